from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from nightrate.llm.batches import slice_text_batches
from nightrate.llm.components import connected_components
from nightrate.llm.ordering import exclusive_prefix_sums
from nightrate.llm.shingles import Shingler, word_hashes
from nightrate.llm.spans import replace_spans
from nightrate.llm.storage import SHUFFLE_CLEANUP_KEY, stored
from nightrate.llm.summaries import join_summary
from nightrate.runtime import get_shared_dir
from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.builders import find_connected_components, shingle_set


def test_slices_preserve_rows_and_contain_at_most_one_long_text():
    texts = [None, "a" * 50, "", "b" * 4, "c" * 4, "d" * 4, "e" * 70, None]
    batches = [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]]
    slices = [
        batch["text"].to_pylist() for batch in slice_text_batches(batches, n_bytes=10)
    ]
    assert sum(slices, []) == texts
    assert all(
        len("".join(filter(None, slice_texts[1:]))) <= 10 for slice_texts in slices
    )


def test_prefix_sums_accumulate_across_partitions(spark):
    df = (
        spark.range(500)
        .selectExpr("id", "IF(id % 10 = 0, 1, 0) AS side")
        .repartition(7)
    )
    expected = []
    for side in (0, 1):
        ids = [n for n in range(500) if (n % 10 == 0) == side]
        expected += zip(ids, accumulate(ids, initial=0))
    conf = spark.conf
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals_df = exclusive_prefix_sums(df, ["id"], within=["side"], total="id")
    finally:
        conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(totals_df.select("id", "total"), expected)


def test_connected_components_handles_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
        (3, 3),
    ]
    expected = enumerate(find_connected_components(100, edges))
    result_df = connected_components(make_df(spark, "x bigint, y bigint", edges * 2))
    assert_rows_equal(result_df, [row for row in expected if not 40 <= row[0] < 50])


def test_join_summary_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for option in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{option}", "4k")
    skewed_df = session.range(40_000).selectExpr(
        "id", "IF(id % 100 = 0, id, -1) AS kind"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("kind").count(), "kind")
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 400,
        39_600: 39_600,
    }
    assert "skew=true" in get_physical_plan(joined_df)


def test_stored_reads_from_shared_dir_and_restores_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    stored_df = stored(spark.range(3).repartition(2))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in stored_df.inputFiles()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting


def test_hashed_shingles_preserve_intersection_sizes():
    texts = [
        "",
        "a",
        "a a",
        "A\vb c\x0cd  e f",
        "a b c d e",
        "É b c d e a",
        "a a a a a a a",
    ]
    hashed_shingles = [Shingler(5).shingles(word_hashes(text)) for text in texts]
    for text, hashes in zip(texts, hashed_shingles):
        intersection_sizes = [
            len(np.intersect1d(hashes, other)) for other in hashed_shingles
        ]
        assert intersection_sizes == [
            len(shingle_set(text) & shingle_set(other)) for other in texts
        ]


def test_overlapping_spans_are_replaced_once():
    assert (
        replace_spans("0123456789", [(7, 10), (1, 3), (2, 4), (4, 5)], "*") == "0*56*"
    )
