"""Deduplicate texts by content hash so that each distinct text is processed once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from nightrate.llm.batches import map_texts
from nightrate.llm.corpus import null_to_empty
from nightrate.llm.storage import stored
from nightrate.operators.joins import SizedFrame


def text_digest() -> Column:
    """Return a 128-bit digest of the ``text`` column, treating null as the empty string."""
    return unhex(substring(sha2(null_to_empty("text"), 256), 1, 32))


def with_digest(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the text's ``digest``."""
    return docs.select(
        col("doc_id").cast("bigint"), "text", text_digest().alias("digest")
    )


def profile_distinct_texts(
    docs: DataFrame, profile_fn: Callable[[str], tuple], schema: str
) -> DataFrame:
    """Materialize one row per distinct text, replacing the text with its ``profile_fn`` output.

    Each row also has the text's ``digest``, ``first_id`` and ``last_id`` (nulls last), ``n_copies``
    and an arbitrary but unique ``text_no``. Duplicates are combined map-side, and the text itself
    is never shuffled.
    """
    profiled = map_texts(
        with_digest(docs),
        lambda texts: map(profile_fn, texts),
        schema,
        keep=["doc_id", "digest"],
    )
    deduplicated = profiled.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        when(count("doc_id") == count("*"), F.max("doc_id")).alias("last_id"),
        count("*").alias("n_copies"),
        *(any_value(name).alias(name) for name in profiled.columns[2:]),
    )
    return stored(deduplicated.withColumn("text_no", monotonically_increasing_id()))


def attach_text(selected: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` from ``docs`` back onto ``selected``, which has one row per ``digest``.

    If the selected digests are few enough to broadcast, a semi join filters out the other texts
    before the shuffle.
    """
    texts = with_digest(docs).select("digest", null_to_empty("text").alias("text"))
    n_selected = selected.count()
    join_keys = SizedFrame(
        selected.select(xxhash64("digest").alias("wanted")), n_selected, 16 * n_selected
    )
    if join_keys.fits_broadcast:
        texts = texts.join(
            broadcast(join_keys.rows), expr("xxhash64(digest) = wanted"), "semi"
        )
    return selected.join(texts.dropDuplicates(["digest"]), "digest")
