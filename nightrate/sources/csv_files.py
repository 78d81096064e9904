"""Read and write CSV files whose fields may contain commas, escaped quotes and newlines."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline

from nightrate.errors import SchemaError
from nightrate.functions.parsing import integer, null_if_missing, number
from nightrate.functions.sql import literal, quoted
from nightrate.operators.columns import project, require_columns
from nightrate.sources.csv_records import split_records
from nightrate.sources.schemas import Schema, to_ddl

CORRUPT_RECORD_COLUMN = "broken_record"

_FIELD_PARSERS = {"bigint": integer, "int": integer, "double": number}


def read_csv(
    spark: SparkSession, path: str, schema: Schema, multiline: bool
) -> DataFrame:
    """Read CSV with a header, matching columns by name to tolerate extra or reordered ones.

    A record with the wrong number of fields fails the job. Set ``multiline`` if fields may contain
    newlines. Files are split across tasks either way, unless their quoting is malformed.
    """
    raw_df = _read_in_ranges(spark, path) if multiline else None
    if raw_df is None:
        raw_df = _create_csv_reader(spark, multiline).csv(
            path, header=True, mode="FAILFAST"
        )
    require_columns(raw_df, schema, path)
    return project(raw_df, **typed_fields(schema))


def read_records(
    spark: SparkSession, paths: list[str], columns: Sequence[str], multiline: bool
) -> DataFrame:
    """Read landed CSV files with all columns as strings.

    A record with the wrong number of fields is kept, with its raw text in ``broken_record``.
    """
    schema = to_ddl(dict.fromkeys([*columns, CORRUPT_RECORD_COLUMN], "string"))
    reader = _create_csv_reader(spark, multiline)
    return reader.csv(
        paths,
        schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )


def typed_fields(schema: Schema) -> dict[str, str]:
    """Build expressions that cast strings to ``schema``; missing or invalid values become null."""
    return {
        name: f"try_cast({_FIELD_PARSERS.get(data_type, null_if_missing)(quoted(name))} AS {data_type})"
        for name, data_type in schema.items()
    }


def land_exports(exports: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write the ``csv_text`` of exports as CSV files, validating each header during the write.

    Each task compacts its exports into one file, with headers stripped and line endings
    normalized, because one file per export would create millions of small files.
    """
    header = ",".join(columns) + "\n"
    line_feed, crlf = literal("\n"), literal("\r\n")
    normalized_df = project(
        exports, "file_name", text=f"replace(csv_text, {crlf}, {line_feed})"
    )
    header_mismatch = f"NOT startswith(concat(text, {line_feed}), {literal(header)})"
    observation = Observation()
    observed_df = normalized_df.observe(
        observation, expr(f"min(IF({header_mismatch}, file_name, NULL)) AS misfit")
    )
    observed_df.selectExpr(f"substr(text, {len(header) + 1})").write.text(path)
    if observation.get["misfit"] is not None:
        raise SchemaError(
            f"{observation.get['misfit']} does not start with the header {header!r}"
        )


def _read_in_ranges(spark: SparkSession, path: str) -> DataFrame | None:
    """Parse ``split_records`` output as strings; return None if unsplittable or headers differ."""
    records = split_records(spark, path)
    headers = [] if records is None else records.filter("is_header").distinct().take(2)
    if len(headers) != 1:
        return None
    [column_names] = csv.reader([headers[0].text])
    schema = to_ddl({f"_{i}": "string" for i in range(len(column_names))})
    fields = from_csv("text", schema, {"escape": '"', "mode": "FAILFAST"})
    return (
        records.filter("NOT is_header")
        .select(inline(array(fields)))
        .toDF(*column_names)
    )


def _create_csv_reader(spark: SparkSession, multiline: bool):
    # Disable column pruning, which would skip validation of each record's field count.
    return spark.read.options(
        escape='"', multiLine=multiline, enforceSchema=False, columnPruning=False
    )
