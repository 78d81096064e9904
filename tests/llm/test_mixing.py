from __future__ import annotations

import math
import random
from collections import Counter
from itertools import count, cycle

import pandas as pd
import pytest

from nightrate.llm import mixing
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.builders import assert_no_python_udfs, make_documents_df

BLOCK_SIZE = 20


def compute_capped_targets(sizes: dict) -> dict:
    """Cap source targets at three epochs, redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        tokens_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if tokens_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: tokens_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_sample_matches_weights(sample_rows: list, sources: list) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for row, source in zip(sample_rows, sources, strict=True):
        sizes[source] += row.size
        sampled_tokens[source] += row.taken
    targets = compute_capped_targets(sizes)
    for row, source in zip(sample_rows, sources):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_tokens[source] - row.target) <= 0.5
        epochs = sampled_tokens[source] // max(sizes[source], 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


@pytest.fixture(scope="module")
def planned(spark):
    rng = random.Random(4)
    rows = [
        (n, "w " * rng.randrange(1, 70), None, rng.choice("aaaabbc"))
        for n in range(600)
    ]
    docs_df = make_documents_df(spark, rows)
    weights_df = make_df(
        spark, "source string, weight double", [("a", 5.0), ("b", 2.0), ("c", 3.0)]
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    targets_df = mixing.compute_source_targets(sizes_df, weights_df)
    return docs_df, targets_df, mixing.mix_sources(sizes_df, targets_df, BLOCK_SIZE)


@pytest.fixture(scope="module")
def pieces(planned) -> pd.DataFrame:
    return planned[2].drop("row_no").toPandas().sort_values(["slot", "offset"])


def test_blocks_are_full_contiguous_and_single_source(planned, pieces):
    assert_no_python_udfs(planned[2])
    blocks = pieces.groupby("slot")
    assert (blocks.n_tokens.cumsum() - pieces.n_tokens == pieces.offset).all()
    assert blocks.n_tokens.sum().max() == BLOCK_SIZE
    assert (blocks.n_tokens.sum() < BLOCK_SIZE).sum() <= 3
    assert blocks.source.nunique().max() == 1


def test_every_mix_prefix_matches_target_proportions(pieces):
    block_sources = pieces.drop_duplicates("slot").source.reset_index(drop=True)
    for source, proportion in {"a": 0.5, "b": 0.2, "c": 0.3}.items():
        assert (
            (block_sources == source).cumsum() - proportion * (block_sources.index + 1)
        ).abs().max() < 4


def test_slots_and_token_counts_match_golden_ratio_reference(planned, pieces):
    remaining = {
        row.source: math.floor(row.target + 0.5) for row in planned[1].collect()
    }
    block_sources = [
        source
        for source in sorted(remaining)
        for _ in range(math.ceil(remaining[source] / BLOCK_SIZE))
    ]
    expected, slots = [], count()
    while any(remaining.values()):
        slot = next(slots)
        source = block_sources[
            int(slot * (math.sqrt(5) - 1) / 2 % 1 * len(block_sources))
        ]
        if remaining[source]:
            expected.append((slot, source, min(remaining[source], BLOCK_SIZE)))
            remaining[source] -= expected[-1][-1]
    blocks = pieces.groupby(["slot", "source"]).n_tokens.sum().reset_index()
    assert_rows_equal(blocks.itertuples(index=False), expected)


def test_documents_are_read_sequentially_and_reshuffled_each_epoch(pieces):
    by_doc_epoch = pieces.groupby(["doc_id", "epoch"])
    assert (
        by_doc_epoch.n_tokens.cumsum() - pieces.n_tokens == pieces.first_token
    ).all()
    first_epoch, second_epoch, *_ = (
        pieces[pieces.source == "c"].groupby("epoch").doc_id.unique()
    )
    assert set(second_epoch) <= set(first_epoch)
    assert (
        sorted(second_epoch)
        != [doc_id for doc_id in first_epoch if doc_id in second_epoch]
        != list(second_epoch)
    )


def test_mix_does_not_depend_on_partitioning(planned, pieces):
    docs_df, targets_df, _ = planned
    result_df = mixing.mix_sources(
        mixing.compute_document_sizes(docs_df.repartition(5)), targets_df, BLOCK_SIZE
    )
    assert_rows_equal(result_df.drop("row_no"), pieces.itertuples(index=False))
