"""Test token alignment against a reference that runs both tokenizer libraries on unsplit texts."""

from __future__ import annotations

import hashlib
import os
import random
import subprocess
import sys
from collections import Counter
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from nightrate.llm.fragments import AlignmentFragment
from nightrate.llm.token_alignment import align_documents
from nightrate.llm.token_pairs import DEFAULT_BYTE_BPE, TokenizerPair, Tokens
from nightrate.llm.tokenization import DEFAULT_MODEL, PieceCodec
from tests.compare import assert_rows_equal
from tests.llm.builders import add_conflicting_columns, make_documents_df, make_text

# Synthetic fragments that the tokenizers split differently or that are sensitive to range boundaries.
TEXT_FRAGMENTS = [
    *"  \n\t\xa0 \x85\x00é漢😀'.1",
    "it's",
    " the",
    "<|endoftext|>",
    "</s>",
    "<0x41>",
    "ß ",
]


@pytest.fixture(scope="module")
def groups_of():
    """Return a function that aligns a text into groups of (A token IDs, B token IDs)."""
    tokenizer_a = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_BPE)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        b_ids = tokenizer_b.encode(text or "")
        if b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ends = {
            end: n for n, end in enumerate(accumulate(map(len, a.tokens), initial=0))
        }
        b_ends = enumerate(
            accumulate(
                (len(get_piece_bytes(token_id)) for token_id in b_ids), initial=0
            )
        )
        boundaries = [(a_ends[end], n) for n, end in b_ends if end in a_ends]
        a_ids = a.ids
        return [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(boundaries)]

    return align_text


def compute_reference_scores(aligned: list[tuple]) -> list[tuple]:
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {b: n for (_, b), n in reversed(counts.most_common())}
    rows = []
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        text = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        count_sum = sum(map(counts.get, links))
        rows.append((doc_id, *sizes, len(groups), len(links), n_best, count_sum, text))
    return rows


@pytest.mark.parametrize("range_bytes", [7, 1 << 15])
def test_alignment_matches_reference_for_any_range_size(spark, groups_of, range_bytes):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(150)]
    texts += [
        None,
        " ",
        "a ",
        "a  b",
        make_text("long", 300),
        "x" * 500,
        f"{make_text(1, 40)} ▁ end",
    ]
    rows = [*enumerate(texts), *[(None, texts[24])] * 2, (1, texts[23])]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    alignments = align_documents(docs, TokenizerPair.load(spark), range_bytes)

    aligned = [(doc_id, groups_of(text)) for doc_id, text in rows]
    assert_rows_equal(alignments.scored(), compute_reference_scores(aligned))
    sides = [
        (doc_id, [a for a, _ in groups], [b for _, b in groups])
        for doc_id, groups in aligned
    ]
    expected = [
        (n, sum(a, []), sum(b, []), [*map(len, a)], [*map(len, b)]) for n, a, b in sides
    ]
    assert_rows_equal(alignments.groups(), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_tokens_has_no_links(spark, rows):
    scored = align_documents(
        make_documents_df(spark, rows), TokenizerPair.load(spark)
    ).scored()
    assert_rows_equal(scored, [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows))


def test_pickled_tokenizers_work_without_package_on_executor(spark, tmp_path):
    payload = cloudpickle.dumps((TokenizerPair.load(spark), PieceCodec.load(spark)))
    script = "import pickle, sys; pair, codec = pickle.load(sys.stdin.buffer)"
    script += "; pair.encode([b' word']); codec.encode(['word'])"
    subprocess.run(
        [sys.executable, "-E", "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_missing_tokenizer_dir_error_names_env_var(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        TokenizerPair.load(spark)


OFFSETS = st.sets(st.integers(1, 29)).map(lambda offsets: [*sorted(offsets), 30])


@given(OFFSETS, OFFSETS, OFFSETS)
def test_fragment_composition_is_associative_and_matches_full_range(
    a_ends, b_ends, bounds
):
    a, b = (Tokens(np.arange(len(ends)), np.array(ends)) for ends in (a_ends, b_ends))
    fragments = [
        AlignmentFragment.of_range(a, b, *ends) for ends in pairwise([0, *bounds])
    ]
    fragments = [
        AlignmentFragment.unpack(fragment.pack(np.uint16), np.uint16)
        for fragment in fragments
    ]
    left_fold = reduce(AlignmentFragment.compose, fragments, AlignmentFragment.empty())
    right_fold = reduce(
        lambda acc, fragment: fragment.compose(acc),
        fragments[::-1],
        AlignmentFragment.empty(),
    )
    expected = AlignmentFragment.of_range(a, b, 0, 30)
    assert (
        left_fold.pack(np.uint16)
        == right_fold.pack(np.uint16)
        == expected.pack(np.uint16)
    )
    assert expected.groups.shape[1] == len(set(a_ends) & set(b_ends))
