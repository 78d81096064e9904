from __future__ import annotations

import re
import struct

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest
from nightrate.llm.syncmers import (
    Syncmers,
    compare_fingerprints,
    fingerprint_documents,
    from_fingerprint,
    anchor_similarity,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.builders import (
    assert_no_python_udfs,
    add_conflicting_columns,
    make_documents_df,
    make_documents_from_texts,
    make_text,
)


def chained_hash(values: list[int]) -> int:
    seed = 42
    for value in values:
        seed = xxh64_intdigest(struct.pack("<Q", value), seed)
    return seed


def compute_reference_fingerprint(tokens: list[str], k: int = 8, s: int = 2) -> str:
    padding, anchors = [0] * (k - 1), []
    padded = (
        padding + [xxh64_intdigest(token.encode(), 42) for token in tokens] + padding
    )
    for offset in range(len(padded) - k + 1 if tokens else 0):
        kmer = padded[offset : offset + k]
        smer_hashes = [
            chained_hash(kmer[i : i + s]) ^ 1 << 63 for i in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append(f"{chained_hash(kmer) >> 24:X}@{offset}")
    return " ".join(anchors)


def compare(spark, pairs, syncmers=Syncmers()):
    pairs_df = make_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    for name in "ab":
        pairs_df = fingerprint_documents(pairs_df, name, name, syncmers)
    anchors_df = pairs_df.select(
        "n", *(from_fingerprint(name).alias(name) for name in "ab")
    )
    result = anchors_df.select(
        "n", anchor_similarity(col("a"), col("b")), syncmers.shared_passages("a", "b")
    )
    assert_no_python_udfs(result)
    return [row[1:] for row in sorted(result.collect())]


def test_fingerprints_match_reference_on_edge_cases(spark):
    long_text = make_text("long", 20_000)
    cases = [
        (None, []),
        (" \n", []),
        ("one", ["one"]),
        ("one", ["one"]),
        ("la " * 30, ["la"] * 30),
        ("漢字 é😀\t" + "x" * 30, ["漢", "字", "é😀", "x" * 24, "x" * 6]),
        (long_text, long_text.split()),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [(None, text) for text, _ in cases])
    )
    result = fingerprint_documents(docs, into="key").select("text", "key")
    assert_rows_equal(
        result,
        [(text, compute_reference_fingerprint(tokens)) for text, tokens in cases],
    )
    assert fingerprint_documents(make_documents_from_texts(spark, [])).count() == 0


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (3, 2)])
def test_detects_passage_of_guaranteed_length_in_any_context(spark, k, s):
    pairs = []
    for n in range(60):
        passage = make_text(n, 2 * k - s - 1)
        pairs.append(
            [
                f"{make_text((n, offset), offset)} {passage} {make_text((offset, n, 0), 9)}"
                for offset in (3, 20)
            ]
        )
    for _, [passage] in compare(spark, pairs, Syncmers(k, s)):
        assert passage.right_start - passage.left_start == 17
        assert 3 <= passage.left_start <= 3 + (2 * k - s - 1) - passage.n_tokens


def test_computes_jaccard_similarity_and_locates_moved_passages(spark):
    a, b, c = (make_text(name, 400) for name in "abc")
    pairs = [(a, a), (None, ""), (a, None), (a, b)]
    pairs += [(f"{a} {b}", f"{a} {c}"), (f"{a} {b}", f"{b} {a}")]
    scores, passages = zip(*compare(spark, pairs))
    assert scores[:4] == (1, 1, 0, 0)
    for score, texts in zip(scores[4:], pairs[4:]):
        x, y = (
            set(re.findall(r"\w+@", compute_reference_fingerprint(text.split())))
            for text in texts
        )
        assert score == len(x & y) / len(x | y)
    assert scores[4] == pytest.approx(1 / 3, abs=0.05)
    assert [row.right_start - row.left_start for row in passages[5]] == [400, -400]
    assert all(390 <= row.n_tokens <= 400 for row in passages[5])


def test_compares_fingerprints_across_text_columns(spark):
    text = make_text("own", 400)
    other_text = make_text(1, 400)
    df = make_df(
        spark,
        "n int, text string, other string",
        [(0, text, text), (1, text, other_text)],
    )
    result = compare_fingerprints(df, ["other"])
    assert_no_python_udfs(result)
    similarity_df = result.selectExpr(
        "n", "fingerprint = other_fingerprint", "near_other"
    )
    assert_rows_equal(similarity_df, [(0, True, 1.0), (1, False, 0.0)])


def test_compares_fingerprint_with_next_row_in_window(spark):
    text = make_text("own", 400)
    other_text = make_text(1, 400)
    rows = [(0, 0, text), (1, 0, text), (2, 0, other_text), (3, 1, None), (4, 1, "")]
    df = make_df(spark, "n int, part int, text string", rows)
    result = compare_fingerprints(df, [], order=Window.partitionBy("part").orderBy("n"))
    assert_no_python_udfs(result)
    assert result.columns == ["n", "part", "fingerprint", "near_next"]
    expected = [(0, 1.0), (1, 0.0), (2, None), (3, 1.0), (4, None)]
    assert_rows_equal(result.select("n", "near_next"), expected)
