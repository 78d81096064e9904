"""Test collocation mining against a brute-force Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from nightrate.llm import collocations, word_windows
from nightrate.llm.collocations import CollocationConfig, mine_collocations
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.builders import add_conflicting_columns, make_documents_df, split_words


def mine_reference_collocations(
    rows: list[tuple], config: CollocationConfig
) -> list[tuple]:
    counts_by_lang, results = defaultdict(Counter), []
    for _, text, lang in rows:
        for words in map(split_words, re.split("[.,;:!?\n-\r]", text or "")):
            counts_by_lang["und" if lang is None else lang].update(
                tuple(words[start : start + size])
                for start in range(len(words))
                for size in range(min(config.max_words, len(words) - start) + 1)
            )
    for lang, counts in counts_by_lang.items():
        candidates = {
            words
            for words in counts
            if len(words) > 1 and counts[words] >= config.min_count
        }
        nested_phrases = {
            words[start:end]
            for words in candidates
            for start in range(len(words))
            for end in range(start, len(words) + (start > 0))
            if 100 * counts[words] >= config.nested_percent * counts[words[start:end]]
        }
        scored = []
        for words in candidates - nested_phrases:
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                1_000_000 * counts[words] ** 2 // (left * right)
                for left, right in split_counts
            ]
            min_score_split = split_counts[scores.index(min(scores))]
            scored.append(
                (
                    " ".join(words),
                    counts[words],
                    *min_score_split,
                    counts[()],
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return results


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(3, 3, 50, 9000),
        CollocationConfig(4, 2, 80, 25),
        CollocationConfig(2, 1),
    ],
)
def test_matches_reference_with_hot_pairs_many_buckets_and_edge_cases(
    spark, monkeypatch, mining
):
    monkeypatch.setattr(word_windows, "HOT_PAIR_WINDOWS", 3)
    rng = random.Random(1)
    tokens = [
        "of the",
        "Of THE",
        *"abcdefgh",
        "É",
        "é",
        "😀",
        "￿",
        "x\xa0y",
        ".",
        "\t",
        "\v",
        "?",
    ]
    weights = [4, *[1] * (len(tokens) - 1)]
    langs = ["en", "en", "und", None, ""]
    rows = [
        (n, " ".join(rng.choices(tokens, weights, k=n)), langs[n % 5])
        for n in range(90)
    ]
    rows += [
        (None, None, "en"),
        (1, "", "blank"),
        (2, ". ,", "blank"),
        (3, "one", "short"),
    ]
    rows += [(4, "la " * 30_000, "long"), *[(5, "new york city, new york", "en")] * 4]
    result_df = mine_collocations(
        add_conflicting_columns(make_documents_df(spark, rows)),
        mining,
        block_bytes=1500,
    )
    assert_rows_equal(result_df, mine_reference_collocations(rows, mining))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    pair_count = 10**15
    left_count = 10**15 + 1
    right_count = 10**15
    rows = [
        ("en", "", 0, 4 * pair_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, pair_count),
    ]
    counts_df = make_df(
        spark, "lang string, phrase string, n_words int, f bigint", rows
    )
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts_df)
    result_df = mine_collocations(make_documents_df(spark, []))
    assert_rows_equal(
        result_df,
        [
            (
                "en",
                1,
                "x y",
                pair_count,
                left_count,
                right_count,
                4 * pair_count,
                999_999,
            )
        ],
    )


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(make_documents_df(spark, [])).count() == 0
