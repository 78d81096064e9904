"""Test corpus builders and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.builders import make_df
from tests.compare import get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "size",
    "key",
    "node",
    "rank",
    "row",
    "row_no",
    "content",
    "score",
    "layout",
    "token_ids",
    "_range",
)


def words(seed: Hashable, n_words: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n_words)
    ]


def make_text(seed: Hashable, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from rows of ID, text and optional language and source."""
    schema = "doc_id bigint, text string, lang string, source string"
    docs = make_df(spark, schema, rows).repartition(3)
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^ \t\n\v\f\r]+", lowercased)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    tokens = split_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def meets_jaccard_threshold(a: set, b: set, percent: int = 80) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]
