from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from nightrate.llm import jaccard_join, tiles
from nightrate.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from nightrate.llm.signature_tree import possible_pairs
from nightrate.llm.tiles import JaccardVerifier
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.builders import (
    meets_jaccard_threshold,
    add_conflicting_columns,
    find_connected_components,
    make_documents_df,
    make_documents_from_texts,
    make_text,
    shingle_set,
    words,
)

SINGLE_BLOCK_EXPRS = ("node", "0L AS block", "array(0L) AS blocks")


def brute_force_jaccard_join(texts: list[str | None], percent: int = 80) -> list[tuple]:
    sets = [{hash(shingle) for shingle in shingle_set(text)} for text in texts]
    pairs = combinations(range(len(sets)), 2)
    overlapping_pairs = ((a, b) for a, b in pairs if not sets[a].isdisjoint(sets[b]))
    edges = [
        (a, b)
        for a, b in overlapping_pairs
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(len(sets), edges)
    return [(n, len(sets[n]), components[n], degrees[n]) for n in range(len(sets))]


def test_tree_traversal_keeps_all_matches_and_prunes_most_non_matches():
    rng = np.random.default_rng(0)
    pools = [rng.integers(-(2**63), 2**63, size) for size in (3, 30, 30, 40, 5000) * 6]
    left, right = (
        [
            pool[: max(1, int(len(pool) * rng.uniform(0.6, 1)))]
            for pool in pools * n_copies
        ]
        for n_copies in (3, 1)
    )
    pairs = product(enumerate(map(set, left)), enumerate(map(set, right)))
    matches = {(i, j) for (i, a), (j, b) in pairs if meets_jaccard_threshold(a, b)}
    candidates = list(zip(*possible_pairs(left, right, 80)))
    assert matches <= set(candidates)
    assert len(set(candidates)) == len(candidates) < 2 * len(matches)


def test_signature_bit_collisions_cause_no_false_negatives():
    colliding_shingles = np.arange(10)
    assert [
        indices.tolist()
        for indices in possible_pairs(
            [colliding_shingles], [colliding_shingles[:8]], 80
        )
    ] == [[0], [0]]


@pytest.mark.parametrize("percent", [80, 50])
def test_chains_dense_clusters_and_boilerplate_match_brute_force(
    cramped_spark, monkeypatch, percent
):
    monkeypatch.setattr(jaccard_join, "RARE_TEXTS", 8)
    rng = random.Random(3)
    chain_words = words("chain", 200)
    base_words = words("crowd", 90)
    texts = [" ".join(chain_words[start : start + 49]) for start in range(0, 100, 5)]
    texts += [
        " ".join(w if rng.random() > 0.015 else f"typo{n}" for w in base_words)
        for n in range(70)
    ]
    texts += [f"{make_text('footer', 40)} {make_text(n, n)}" for n in range(30)]
    texts += [make_text("short", n) for n in range(1, 16)] + [
        make_text("short", 3).upper(),
        "É",
        "é",
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        make_text("long", 40_000),
        make_text("long", 35_000),
        *texts[:5] * 2,
    ]
    rng.shuffle(texts)
    result_df = group_near_duplicates(
        add_conflicting_columns(make_documents_from_texts(cramped_spark, texts)),
        percent,
        tile_shingles=1500,
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(texts, percent))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c = (make_text(name, 60) for name in "abc")
    expected = [(1, f"{a} more"), (1, b), (None, c), (5, None), (6, None), (7, " ")]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*expected, *expected, (2, a), (None, a), (9, b)])
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_connects_dense_cluster_without_comparing_all_pairs(spark):
    dense_cluster = [[*range(19), 100 + n] for n in range(400)]
    # The first and last sets are similar, which is only detected by comparing distant tiles.
    sets = [list(range(50, 70)), *dense_cluster, list(range(51, 71))]
    n_compared = spark.sparkContext.accumulator(0)

    def generate_all_pairs(left, right):
        n_compared.add(len(left) * len(right))
        return np.nonzero(np.ones((len(left), len(right))))

    shingles_df = make_df(spark, "node long, shingles array<long>", enumerate(sets))
    members_df = shingles_df.selectExpr(
        *SINGLE_BLOCK_EXPRS, "20L AS size", "1L AS n_copies"
    )
    result_df = JaccardVerifier(
        shingles_df, generate_all_pairs, 80, tile_shingles=160
    ).components(members_df)
    assert_rows_equal(result_df, enumerate([0, *[1] * 400, 0]))
    assert n_compared.value < 400 * 400 / 8


def test_counts_dense_cluster_links_without_comparing_all_pairs(cramped_spark):
    rng, base_shingles = random.Random(4), range(36)
    # Sets missing two base shingles match at exactly 80%. Those missing more match only some sets.
    edit_counts = [*[1, 2] * 200, *[3, 4] * 4, 30]
    sets = [
        [
            *rng.sample(base_shingles, len(base_shingles) - n_edits),
            *range(100 * n, 100 * n + n_edits),
        ]
        for n, n_edits in enumerate(edit_counts, 1)
    ]
    n_compared = cramped_spark.sparkContext.accumulator(0)

    def generate_all_pairs(left, right):
        n_compared.add(len(left) * len(right))
        return np.nonzero(np.ones((len(left), len(right))))

    shingles_df = make_df(
        cramped_spark, "node long, shingles array<long>", enumerate(sets)
    )
    members_df = shingles_df.selectExpr(
        *SINGLE_BLOCK_EXPRS, "36L AS size", "1 + node % 3 AS n_copies"
    )
    result_df = JaccardVerifier(
        shingles_df, generate_all_pairs, 80, tile_shingles=300
    ).count_links(members_df)

    def count_expected_links(node: int) -> int:
        similar_nodes = (
            n
            for n, other in enumerate(sets)
            if meets_jaccard_threshold(set(sets[node]), set(other))
        )
        return sum(1 + n % 3 for n in similar_nodes if n != node)

    assert_rows_equal(
        result_df,
        [(node, 0, count_expected_links(node)) for node in range(len(sets) - 1)],
    )
    assert n_compared.value < 400 * 400 / 8


def test_candidate_pairs_scale_linearly_for_corpus_with_shared_sentences(spark):
    def count_candidate_pairs(n_texts: int) -> int:
        sentences_expr = (
            f"explode(transform(sequence(1, 4), n -> pmod(xxhash64(id, n), {n_texts})))"
        )
        postings_df = spark.range(n_texts).selectExpr(
            "id AS node", f"{sentences_expr} AS key"
        )
        block_sizes_df = tiles.candidate_blocks(postings_df).groupBy("block").count()
        return block_sizes_df.selectExpr("sum(count * count)").first()[0]

    assert count_candidate_pairs(8192) < 4.5 * count_candidate_pairs(2048) < 8192 * 50


def test_links_are_counted_once_for_texts_in_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SETS", 6)
    rng = random.Random(5)
    base_words = words("crowd", 90)
    texts = [
        " ".join(make_text(n, 20) for n in rng.sample(range(150), 4))
        for _ in range(300)
    ]
    texts += [
        f"{text} {make_text(n, n % 3 + 1)}"
        for n, text in enumerate(texts[:40] * 2, 100)
    ]
    texts += [
        " ".join(w if rng.random() > 0.015 else f"typo{n}" for w in base_words)
        for n in range(30)
    ]
    block_assignments = []

    def spy_candidate_blocks(postings_df):
        block_assignments.append(tiles.candidate_blocks(postings_df))
        return block_assignments[0]

    monkeypatch.setattr(jaccard_join, "candidate_blocks", spy_candidate_blocks)
    assert_rows_equal(
        group_near_duplicates(make_documents_from_texts(spark, texts), 50),
        brute_force_jaccard_join(texts, 50),
    )
    assert block_assignments[0].filter("size(blocks) > 1").count() > 100


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_from_texts(spark, [])).count() == 0
