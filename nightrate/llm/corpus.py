"""Corpus table schemas and definitions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count

from nightrate.operators.columns import require_columns

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# A vector can be normalized if all its components are finite and at least one is nonzero.
IS_USABLE_VECTOR = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""

N_FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the declared columns of ``<name>.parquet``; raise ``SchemaError`` if any is missing."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    require_columns(df, TABLES[name], path)
    return df.select(
        *(col(column).cast(dtype) for column, dtype in TABLES[name].items())
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with the empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("bigint")


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, one of five stable folds; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)
