from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from nightrate.llm.substring_dedup import (
    MinHashBander,
    remove_repeated_passages,
    tune_bands,
)
from tests.compare import assert_rows_equal
from tests.llm.builders import (
    meets_jaccard_threshold,
    add_conflicting_columns,
    find_connected_components,
    make_documents_df,
    make_documents_from_texts,
    make_text,
    shingle_set,
    split_words,
    words,
)


def get_paragraph_ranges(text: str) -> set[range]:
    """Return word ranges for long lines, runs of short lines, and the chunks of those runs."""
    ranges, boundaries, offset = set(), [0], 0
    for length in [*(len(split_words(line)) for line in text.split("\n")), None]:
        if length is not None and length < 50:
            offset += length
            boundaries += [offset] * (offset - boundaries[-1] >= 50)
            continue
        if len(boundaries) > 1:
            boundaries[-1] = offset
            ranges |= {
                range(boundaries[0], offset),
                *map(range, boundaries, boundaries[1:]),
            }
        if length:
            ranges.add(range(offset, offset + length))
            offset += length
        boundaries = [offset]
    return ranges


def brute_force_deduplicate(texts: dict[int, str]) -> dict[int, list[str]]:
    """Deduplicate texts by pairwise paragraph similarity and exact matches of 50-word windows."""
    doc_words = {doc_id: split_words(text) for doc_id, text in sorted(texts.items())}
    removed = defaultdict(set)
    first_doc_by_window = {}
    paragraphs = []
    for doc_id, tokens in doc_words.items():
        for i in range(len(tokens) - 49):
            if (
                first_doc_by_window.setdefault(tuple(tokens[i : i + 50]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(i, i + 50))
        for span in get_paragraph_ranges(texts[doc_id]):
            paragraphs.append(
                (doc_id, span, shingle_set(" ".join(tokens[i] for i in span)))
            )

    inverted_index = defaultdict(list)
    for paragraph_id, (*_, shingles) in enumerate(paragraphs):
        for shingle in shingles:
            inverted_index[shingle].append(paragraph_id)
    candidates = {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if meets_jaccard_threshold(paragraphs[a][2], paragraphs[b][2])
    ]
    first_doc_by_shingle = {}
    for (doc_id, span, _), root in zip(
        paragraphs, find_connected_components(len(paragraphs), edges)
    ):
        repeated = set()
        for i in span[:-4]:
            if (
                first_doc_by_shingle.setdefault(
                    (root, *doc_words[doc_id][i : i + 5]), doc_id
                )
                < doc_id
            ):
                repeated.update(range(i, i + 5))
        if paragraphs[root][0] < doc_id:
            offsets = [
                0,
                *accumulate(
                    len(split_words(line)) for line in texts[doc_id].split("\n")
                ),
            ]
            matched = [
                line
                for line in map(range, offsets, offsets[1:])
                if line == span or repeated & set(line)
            ]
            removed[doc_id].update(
                range(matched[0].start, matched[-1].stop) if matched else ()
            )
    return {
        n: [w for i, w in enumerate(tokens) if i not in removed[n]]
        for n, tokens in doc_words.items()
    }


def test_tuned_bands_meet_target_recall_with_few_false_positives():
    n_bands, n_rows = tune_bands(0.8, 0.999)
    assert n_bands * n_rows <= 64
    bander = MinHashBander(n_bands, n_rows)
    rng = np.random.default_rng(1)

    def collision_rate(n_shared: int) -> float:
        unions = rng.integers(-(2**63), 2**63, (2000, 100))
        size = 50 + n_shared // 2
        return np.mean(
            [len(bander.collisions([u[:size]], [u[-size:]])[0]) for u in unions]
        )

    assert collision_rate(80) > 0.995
    assert collision_rate(20) < 0.05
    with pytest.raises(ValueError):
        tune_bands(0.01, 0.999)


def test_removes_duplicate_passages_and_preserves_other_text(cramped_spark):
    passage = make_text("passage", 50)
    short_text = make_text("short", 49)
    line = words("line", 96)
    near_duplicate = [*line[:48], "changed", *line[49:]]
    # Similar to the near-duplicate, but below the similarity threshold for the original line.
    transitive_duplicate = [
        *near_duplicate[:24],
        "changed",
        *near_duplicate[25:72],
        *near_duplicate[72:92],
    ]
    long_text = make_text("long", 30_000)
    cases = [
        (
            1,
            f"{make_text(1, 9)} {passage} {make_text(2, 9)}\n{short_text}\n{' '.join(line)}",
            None,
        ),
        (2, f"Ünï {passage.upper()} 😀 end", "Ünï 😀 end"),
        (3, "Start\n" + passage.replace(" ", "\n"), "Start\n"),
        (4, f"{short_text}\nstays", None),
        (5, f"top\n{' '.join(near_duplicate)}\nbottom", "top\nbottom"),
        (6, " ".join(transitive_duplicate), ""),
        (7, f"{make_text(7, 60)}\n{make_text(7, 60)}", None),
        (8, long_text, None),
        (8, long_text, None),
        (9, long_text, ""),
        (None, f"{passage}\ntail", "tail"),
        (10, None, ""),
        (11, "", None),
        (12, "tiny copy", None),
        (13, "tiny copy", None),
    ]
    docs = add_conflicting_columns(
        make_documents_df(cramped_spark, [case[:2] for case in cases])
    )
    result = remove_repeated_passages(docs, tile_shingles=100).collect()
    expected = [
        (doc_id, text if deduped is None else deduped)
        for doc_id, text, deduped in cases
    ]
    assert_rows_equal([row[:2] for row in result], expected)

    by_id = {row.doc_id: row[2:] for row in result}
    assert by_id[1] == (213, 146, 0, [], [])
    # The whole line is similar to a later one, but only the passage occurs in an earlier document.
    assert by_id[2] == (53, 53, 50, [(4, 404)], [1])


def test_removes_near_duplicate_passages_spanning_short_lines(spark):
    def wrap(passage: list[str], width: int) -> str:
        return "\n".join(
            " ".join(passage[i : i + width]) for i in range(0, len(passage), width)
        )

    # Synthetic edits: replace every 50th word so that no 50-word window matches exactly.
    def edit(passage: list[str]) -> list[str]:
        return ["changed" if i % 50 == 49 else word for i, word in enumerate(passage)]

    verse = words("verse", 96)
    line = words("line", 240)
    prefix = words("part", 50)
    unique_text = make_text(0, 60)
    half_new = wrap([*verse[:48], *words("new", 48)], 12)
    cases = [
        (1, wrap(verse, 12), None),
        (2, wrap(edit(verse), 12), ""),
        (3, f"{unique_text}\n{wrap(edit(verse), 7)}", f"{unique_text}\n"),
        (4, half_new, None),
        (5, " ".join(line), None),
        (6, wrap(edit(line), 11), ""),
        (7, wrap([*prefix, *words(7, 70)], 10), None),
        (8, wrap([*edit(prefix), *words(8, 70)], 10), wrap(words(8, 70), 10)),
        (9, wrap([*edit(prefix), *words(9, 70)], 1), wrap(words(9, 70), 1)),
        (
            10,
            f"Own heading\n{wrap(edit(verse), 9)}\nown footer",
            "Own heading\nown footer",
        ),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    expected = [
        (doc_id, text if deduped is None else deduped)
        for doc_id, text, deduped in cases
    ]
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_from_texts(spark, [])).count() == 0
