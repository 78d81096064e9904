"""Normalisation of prompt, instruction and message records into canonical turns.

A hash of each record's nested field paths selects a declarative mapping that extracts its turns
as ``array<struct<role, text>>``. Normalisation uses only row-level SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    octet_length,
    parse_json,
    sha2,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, VariantType

from nightrate.llm.corpus import null_to_empty
from nightrate.llm.expressions import let

LAST_PART = 2**63 - 1
LONGEST_JSON_STRING = 20_000_000


@dataclass(frozen=True)
class SingleTurn:
    """Maps record fields to one turn of ``role``, joining their text with blank lines.

    Empty fields are skipped. A turn with no ``required`` fields is omitted if its text is empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        texts = (
            _extract_string(record, path) for path in self.required + self.optional
        )
        text = concat_ws("\n\n", *(nullif(text, lit("")) for text in texts))
        turns = array(turn(lit(self.role), text))
        return turns if self.required else F.filter(turns, lambda t: t["text"] != "")


@dataclass(frozen=True)
class TurnList:
    """Maps each element of the array at ``path`` to a turn.

    ``role`` and ``texts`` are paths relative to an element. The text comes from the first path in
    ``texts`` that is present; a path with ``[]`` concatenates the parts of a list. ``roles`` maps
    source role names to canonical ones.
    """

    path: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts))

    def turns(self, record: Column) -> Column:
        def parse_turn(element: Column) -> Column:
            source_role = _extract_string(element, self.role)
            role_cases = (
                when(source_role == old, new) for old, new in self.roles.items()
            )
            text = coalesce(*(_extract_string(element, path) for path in self.texts))
            return turn(coalesce(*role_cases, source_role), text)

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


Layout = Sequence[SingleTurn | TurnList]

_SYSTEM = SingleTurn("system", optional=("system",))

# Field mappings for common fine-tuning formats.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, TurnList("messages", "role", ("content",))),
    "message_parts": (_SYSTEM, TurnList("messages", "role", ("content[].text",))),
    "mixed_messages": (
        _SYSTEM,
        TurnList("messages", "role", ("content[].text", "content")),
    ),
    "speakers": (
        _SYSTEM,
        TurnList(
            "conversations", "from", ("value",), {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction_output": (
        _SYSTEM,
        SingleTurn("user", ("instruction",), ("input",)),
        SingleTurn("assistant", ("output",)),
    ),
    "instruction_response": (
        _SYSTEM,
        SingleTurn("user", ("instruction",), ("context",)),
        SingleTurn("assistant", ("response",)),
    ),
    "prompt_completion": (
        _SYSTEM,
        SingleTurn("user", ("prompt",)),
        SingleTurn("assistant", ("completion",)),
    ),
}


def turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    return struct(null_to_empty(role).alias("role"), null_to_empty(text).alias("text"))


def normalize_turns(
    df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS, column: str = "record"
) -> DataFrame:
    """Replace ``column`` with the detected ``layout`` and canonical ``turns``, keeping every row.

    A record may be a struct, a variant or a JSON string. For duplicate JSON keys, the last value
    is used. Spark's JSON parser rejects strings over 20 million characters, so they fail the job;
    structs and variants bypass that parser.

    The fingerprint covers only paths required by at least one layout, so ids, metadata and field
    order are ignored. A record with more of those paths than any single layout gets the most
    specific layout it satisfies, with ties going to the first. Both output columns are null for
    null, malformed or unrecognised records; use ``count_record_schemas`` to inspect those.
    Other columns pass through unless they share a name with an output column. Empty input
    produces empty output.
    """
    required_paths = {
        name: sorted({path for mapping in layout for path in mapping.required})
        for name, layout in layouts.items()
    }
    names_by_fingerprint = {
        hashlib.sha256("\n".join(paths).encode()).hexdigest(): name
        for name, paths in required_paths.items()
    }
    if len(names_by_fingerprint) < len(layouts):
        raise ValueError("Two layouts require the same fields")
    known_paths = sorted(set().union(*required_paths.values()))
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)

    record = col(column)
    paths = array_intersect(lit(known_paths), field_paths(record, depth))
    layout_lookup = map_from_arrays(
        lit(list(names_by_fingerprint)), lit(list(names_by_fingerprint.values()))
    )

    def detect_layout(record_paths: Column) -> Column:
        by_specificity = sorted(
            required_paths, key=lambda name: -len(required_paths[name])
        )
        missing_paths = (
            array_except(lit(required_paths[name]), record_paths)
            for name in by_specificity
        )
        fallbacks = (
            when(size(missing) == 0, name)
            for missing, name in zip(missing_paths, by_specificity)
        )
        return coalesce(
            try_element_at(layout_lookup, _fingerprint(record_paths)), *fallbacks
        )

    layout_cases = (
        when(
            col("layout") == name,
            concat(*(mapping.turns(record) for mapping in layout)),
        )
        for name, layout in layouts.items()
    )
    return (
        df.withColumn(column, _as_variant(df, column))
        .withColumn("layout", let(paths, detect_layout))
        .withColumn("turns", coalesce(*layout_cases))
        .drop(column)
    )


def count_record_schemas(
    df: DataFrame, column: str = "record", depth: int = 5
) -> DataFrame:
    """Return each distinct set of field ``paths`` with its ``fingerprint`` and ``n_records``.

    Null and malformed records have the single path ``""``.
    """
    parsed_df = df.select(_as_variant(df, column).alias("record"))
    paths_df = parsed_df.select(
        sort_array(field_paths(col("record"), depth)).alias("paths")
    )
    counts_df = paths_df.groupBy("paths").agg(count("*").alias("n_records"))
    return counts_df.select(_fingerprint(col("paths")).alias("fingerprint"), "*")


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return a variant's distinct leaf paths, such as ``messages[].role``, up to ``depth`` levels."""
    current_path = lit("") if prefix is None else prefix
    if depth == 0:
        return array(current_path)

    def get_entry_paths(entry: Column) -> Column:
        child_path = (
            entry["key"] if prefix is None else concat_ws(".", prefix, entry["key"])
        )
        return field_paths(entry["value"], depth - 1, child_path)

    def get_element_paths(element: Column) -> Column:
        return field_paths(element, depth - 1, concat(current_path, lit("[]")))

    nested_paths = coalesce(
        transform(map_entries(value.try_cast("map<string, variant>")), get_entry_paths),
        transform(value.try_cast("array<variant>"), get_element_paths),
    )
    return coalesce(array_distinct(flatten(nested_paths)), array(current_path))


def collect_turns(rows: DataFrame, turns_per_part: int = 128) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into ``conv_id``, ``part``, ``turns``.

    Long conversations are split into parts by turn number, so no task has to hold a whole one.
    Rows with the same turn number, including duplicates, are all kept and ordered by role and
    text. Rows with a null turn number form the last part. Null ids are grouped as one
    conversation, and other columns are ignored.
    """
    part = coalesce(expr(f"turn div {turns_per_part}"), lit(LAST_PART)).alias("part")
    numbered_turn = struct("turn", turn(col("role"), col("text")).alias("said"))
    turns = sort_array(collect_list(numbered_turn))["said"]
    return rows.groupBy("conv_id", part).agg(turns.alias("turns"))


def _as_variant(df: DataFrame, column: str) -> Column:
    data_type = df.schema[column].dataType
    if isinstance(data_type, VariantType):
        return col(column)
    if not isinstance(data_type, StringType):
        return to_variant_object(column)
    # Duplicate keys can only be allowed through a session config, which Spark reads at execution time.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_oversized = octet_length(column) > LONGEST_JSON_STRING
    return when(is_oversized, parse_json(column)).otherwise(try_parse_json(column))


def _fingerprint(paths: Column) -> Column:
    return sha2(array_join(sort_array(paths), "\n"), 256)


def _extract_string(value: Column, path: str) -> Column:
    array_path, is_list, element_path = path.partition("[].")
    if not is_list:
        return try_variant_get(value, f"$.{path}", "string")
    parts = try_variant_get(value, f"$.{array_path}", "array<variant>")
    return array_join(
        transform(parts, lambda part: _extract_string(part, element_path)), ""
    )
