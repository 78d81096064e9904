"""Deduplicate passages across documents, keeping the copy in the earliest document.

Candidate paragraph pairs are found by MinHash LSH banding, verified by exact Jaccard similarity
and clustered into connected components. Within a component, the paragraph is kept in the first
document and removed from the others. A paragraph is a line of at least ``min_words`` words, or
consecutive shorter lines that total at least as many.

Paragraph similarity misses passages that are embedded in a paragraph or that cross a paragraph
boundary. To catch these, every n-gram of ``min_words`` words is also treated as a paragraph, but
must match exactly. Identical n-grams always collide, so a single band with a single MinHash value
is sufficient, and adjacent n-grams usually share that value.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, monotonically_increasing_id
from xxhash import xxh3_128_digest

from nightrate.llm.batches import map_texts
from nightrate.llm.copies import attach_text, profile_distinct_texts, with_digest
from nightrate.llm.corpus import WORD
from nightrate.llm.shingles import SHINGLE_WORDS, Shingler, odd_multipliers, word_hashes
from nightrate.llm.spans import merge_spans, replace_spans
from nightrate.llm.storage import stored
from nightrate.llm.summaries import join_summary
from nightrate.llm.tiles import (
    IS_FIRST_BLOCK,
    TILE_SHINGLES,
    Pairs,
    Sets,
    JaccardVerifier,
    candidate_blocks,
)
from nightrate.operators.columns import aggregate, with_columns, project

MAX_DOC_ID = 2**63 - 1

_PROFILE_SCHEMA = """
    n_words int,
    anchors array<bigint>,
    paragraphs array<struct<
        start: int, stop: int, is_joined: boolean, key: binary, size: bigint, bands: array<bigint>
    >>
"""
_LOCATED_SCHEMA = """
    paragraphs array<struct<
        place: int, kept_in: bigint, key: array<bigint>, start: array<int>, stop: array<int>
    >>
"""
_RESULT_SCHEMA = """
    text string,
    n_words bigint,
    repeated_words bigint,
    removed_words bigint,
    removed_spans array<struct<start: int, end: int>>,
    kept_in array<bigint>
"""


def tune_bands(
    similarity: float, recall: float, max_hashes: int = 64
) -> tuple[int, int]:
    """Return the band count and rows per band that achieve ``recall`` for pairs at ``similarity``.

    Rows per band are maximized within ``max_hashes``, since longer bands reduce false positives.
    """
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
    for n_rows in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // n_rows + 1):
            if math.pow(1 - similarity**n_rows, n_bands) <= 1 - recall:
                return n_bands, n_rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


class MinHashBander:
    """An LSH hasher that splits MinHash signatures into bands and reduces each band to one key."""

    def __init__(self, n_bands: int, n_rows: int):
        self._permutations = odd_multipliers(n_bands * n_rows, seed=1)[:, None]
        self._mixers = odd_multipliers(n_bands * n_rows, seed=2).reshape(
            n_bands, n_rows
        )

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band for a non-empty shingle set."""
        chunks = (
            shingles[start : start + 4096] for start in range(0, len(shingles), 4096)
        )
        signature = np.min(
            [(self._permutations * chunk).min(axis=1) for chunk in chunks], axis=0
        )
        return (signature.reshape(self._mixers.shape) * self._mixers).sum(axis=1)

    def collisions(self, left: Sets, right: Sets) -> Pairs:
        """Return the indices of the set pairs that collide in at least one band."""
        left_keys, right_keys = (
            np.array([self.keys(s) for s in sets]) for sets in (left, right)
        )
        return np.nonzero((left_keys[:, None] == right_keys[None]).any(axis=2))


def paragraph_spans(text: str, min_words: int) -> Iterator[tuple[int, int, bool]]:
    """Yield each paragraph's start and stop word offsets and whether it joins multiple lines.

    A paragraph is a line of at least ``min_words`` words, or consecutive shorter lines that total
    as many. A group of short lines may contain several passages, so it is also split at line
    boundaries into chunks of at least ``min_words`` words. Chunks must not overlap, or they would
    chain together into a single connected component.
    """
    lines = pairwise(_line_word_offsets(text))
    for is_long, line_group in groupby(
        lines, lambda line: line[1] - line[0] >= min_words
    ):
        if is_long:
            yield from ((*line, False) for line in line_group)
            continue
        starts, stops = zip(*line_group)
        split_points, end = [starts[0]], stops[-1]
        for stop in stops:
            if min(stop - split_points[-1], end - stop) >= min_words:
                split_points.append(stop)
        if end - split_points[0] >= min_words:
            yield split_points[0], end, True
        if len(split_points) > 1:
            yield from ((*chunk, True) for chunk in pairwise([*split_points, end]))


def _line_word_offsets(text: str) -> list[int]:
    """Return the starting word offset of each line, followed by the total word count."""
    return list(
        accumulate(
            (len(line.split()) for line in text.encode().splitlines()), initial=0
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    percent: int = 80,
    recall: float = 0.999,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller id.

    A paragraph (see ``paragraph_spans``) is removed if its shingles are at least ``percent``
    similar to those of a paragraph in such a document. So is any n-gram of ``min_words`` words
    that occurs in one. Matching ignores case and whitespace. Paragraph pairs exactly at
    ``percent`` are detected with probability ``recall``, more similar pairs with higher
    probability, and identical n-grams always. Leading and trailing lines of a multi-line paragraph
    are kept if they share no shingles with the earlier matching paragraphs.

    Returns one row per input row, with ``doc_id``, ``text``, ``n_words`` (the original word
    count), ``repeated_words`` (words in passages shared with any other document),
    ``removed_words`` (how many of those were removed), ``removed_spans`` (code point offsets in
    the original text) and ``kept_in`` (the documents that retain the removed passages).

    Null texts become empty strings. Duplicates within a document, or between rows with the same
    id, are kept. Null ids are treated as a single id that sorts last. Other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    shingler = Shingler(SHINGLE_WORDS)
    bander = MinHashBander(*tune_bands(percent / 100, recall))
    ngram_hasher = _RunHasher(min_words)

    def profile_text(text: str) -> tuple:
        words, paragraphs = word_hashes(text), []
        for start, stop, is_joined in paragraph_spans(text, min_words):
            shingles = shingler.shingles(words[start:stop])
            key = xxh3_128_digest(shingles)
            paragraphs.append(
                (start, stop, is_joined, key, len(shingles), bander.keys(shingles))
            )
        return len(words), ngram_hasher.anchors(words), paragraphs

    texts = profile_distinct_texts(docs, profile_text, _PROFILE_SCHEMA)
    texts = with_columns(texts, first_id=f"coalesce(first_id, {MAX_DOC_ID})")
    paragraphs = _group_similar_paragraphs(
        texts, docs, shingler, bander, percent, tile_shingles
    )
    matches = stored(_find_duplicate_spans(paragraphs))
    dup_texts = texts.filter(
        f"n_words >= {min_words} AND first_id < coalesce(last_id, {MAX_DOC_ID})"
    )
    dup_spans = (
        project(
            matches.filter("NOT (is_joined AND is_linked)"),
            "text_no",
            "start",
            "stop",
            "keeper",
        )
        .unionByName(
            _trim_to_shared_lines(matches.filter("is_linked"), texts, docs, shingler)
        )
        .unionByName(_find_exact_duplicate_runs(texts, docs, ngram_hasher))
        .unionByName(
            project(dup_texts, "text_no", start="0", stop="n_words", keeper="first_id")
        )
    )
    by_text = aggregate(
        dup_spans, "text_no", repeats="collect_list(array(start, stop, keeper))"
    )
    by_digest = by_text.join(texts.select("text_no", "digest"), "text_no")
    annotated = with_digest(docs).join(by_digest, "digest", "left")
    return map_texts(
        annotated,
        lambda *columns: map(_remove_duplicate_spans, *columns),
        _RESULT_SCHEMA,
        ["doc_id"],
        ["doc_id", "repeats"],
    )


class _RunHasher:
    """A hasher for n-grams of ``n_words`` words.

    An n-gram's anchor (minimizer) is the minimum hash of its half-length shingles.
    """

    def __init__(self, n_words: int):
        self.n_words = n_words
        self._whole = Shingler(n_words)
        self._half = Shingler(n_words - n_words // 2)

    def anchors(self, words: np.ndarray) -> np.ndarray:
        """Return the distinct anchors of all n-grams."""
        return np.unique(self._anchor_of_each(words))

    def colliding(self, text: str, anchors: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the n-grams whose anchor is in ``anchors``."""
        words = word_hashes(text)
        starts = np.flatnonzero(np.isin(self._anchor_of_each(words), anchors))
        return starts.astype(np.int32), self._whole.runs(words)[starts]

    def _anchor_of_each(self, words: np.ndarray) -> np.ndarray:
        if len(words) < self.n_words:
            return words[:0]
        return sliding_window_view(self._half.runs(words), self.n_words // 2 + 1).min(
            axis=1
        )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans whose ``key`` occurs in multiple documents, with the lowest id as ``keeper``."""
    id_ranges = aggregate(spans, "key", keeper="min(first_id)", last="max(first_id)")
    return join_summary(spans, id_ranges.filter("keeper < last").drop("last"), "key")


def _group_similar_paragraphs(
    texts: DataFrame,
    docs: DataFrame,
    shingler: Shingler,
    bander: MinHashBander,
    percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Return every paragraph with a ``key`` that identifies its connected component.

    If ``is_linked`` is false, all paragraphs in the component have identical shingle sets.
    """
    paragraphs = texts.select("text_no", "digest", "first_id", inline("paragraphs"))
    distinct = paragraphs.select("key", "digest", "start", "stop", "size", "bands")
    distinct = distinct.dropDuplicates(["key"]).withColumn(
        "node", monotonically_increasing_id()
    )
    distinct = stored(distinct)

    blocks = candidate_blocks(project(distinct, "node", key="explode(bands)"))
    members = stored(distinct.drop("key", "bands").join(blocks, "node"))

    def shingle_batch(
        batch: list[str], batch_spans: list[list[list[int]]]
    ) -> Iterator[tuple]:
        for words, spans in zip(map(word_hashes, batch), batch_spans):
            yield (
                [
                    (node, shingler.shingles(words[start:stop]))
                    for node, start, stop in spans
                ],
            )

    spans = aggregate(
        members.filter(IS_FIRST_BLOCK),
        "digest",
        places="collect_list(array(node, start, stop))",
    )
    schema = "sets array<struct<node: bigint, shingles: array<bigint>>>"
    sets = map_texts(
        attach_text(spans, docs), shingle_batch, schema, keep=[], given=["places"]
    )
    verifier = JaccardVerifier(
        sets.select(inline("sets")), bander.collisions, percent, tile_shingles
    )
    components = verifier.components(
        project(members, "node", "block", "blocks", "size", n_copies="1L")
    )

    clusters = with_columns(
        distinct.join(components, "node", "left"), is_linked="component IS NOT NULL"
    )
    clusters = stored(
        project(clusters, "key", "is_linked", cluster="coalesce(component, node)")
    )
    clustered = paragraphs.join(clusters, "key")
    columns = ("text_no", "first_id", "start", "stop", "is_joined", "is_linked")
    return stored(project(clustered, *columns, key="cluster"))


def _trim_to_shared_lines(
    matches: DataFrame, texts: DataFrame, docs: DataFrame, shingler: Shingler
) -> DataFrame:
    """Trim each paragraph to the first and last lines with a shingle duplicated in its component.

    Joining lines may attach original content, such as a heading, to a duplicated passage. That
    content must not be removed.
    """

    def locate_shingles(text: str, spans: list[list[int]]) -> tuple:
        hashes = shingler.runs(word_hashes(text))
        offsets = np.array(_line_word_offsets(text), np.int32)
        paragraphs = []
        for index, (cluster, start, stop, kept_id) in enumerate(spans):
            starts = np.arange(start, stop - SHINGLE_WORDS + 1)
            line_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
            line_stops = offsets[np.searchsorted(offsets, starts + SHINGLE_WORDS)]
            paragraphs.append(
                (index, kept_id, hashes[starts] ^ cluster, line_starts, line_stops)
            )
        return (paragraphs,)

    by_text = aggregate(
        matches, "text_no", places="collect_list(array(key, start, stop, keeper))"
    )
    by_text = stored(
        by_text.join(texts.select("text_no", "digest", "first_id"), "text_no")
    )
    locations = map_texts(
        attach_text(by_text, docs),
        lambda *columns: map(locate_shingles, *columns),
        _LOCATED_SCHEMA,
        keep=["text_no", "first_id"],
        given=["places"],
    )
    locations = stored(locations).select("text_no", "first_id", inline("paragraphs"))
    shingle_cols = inline(arrays_zip("key", "start", "stop"))
    shared = _find_duplicate_spans(
        locations.select("text_no", "first_id", "place", "kept_in", shingle_cols)
    )
    shared = shared.filter("keeper < first_id OR kept_in = first_id")
    agg_exprs = {"start": "min(start)", "stop": "max(stop)", "keeper": "min(kept_in)"}
    return stored(aggregate(shared, "text_no", "place", **agg_exprs).drop("place"))


def _find_exact_duplicate_runs(
    texts: DataFrame, docs: DataFrame, hasher: _RunHasher
) -> DataFrame:
    """Return each text's spans of n-grams found in multiple documents, with their ``keeper``."""
    anchors = _find_duplicate_spans(
        project(texts, "text_no", "first_id", key="explode(anchors)")
    )
    candidates = aggregate(anchors, "text_no", anchors="collect_list(key)")
    candidates = stored(
        candidates.join(texts.select("text_no", "digest", "first_id"), "text_no")
    )
    hashed = map_texts(
        attach_text(candidates, docs),
        lambda *columns: map(hasher.colliding, *columns),
        "start array<int>, key array<bigint>",
        keep=["text_no", "first_id"],
        given=["anchors"],
    )
    ngrams = stored(hashed).select(
        "text_no", "first_id", inline(arrays_zip("start", "key"))
    )
    sorted_starts_expr = "sort_array(collect_list(start))"
    starts = aggregate(
        _find_duplicate_spans(ngrams), "text_no", "keeper", at=sorted_starts_expr
    )
    boundaries = project(
        starts,
        "text_no",
        "keeper",
        start="filter(at, (x, i) -> NOT get(at, i - 1) <=> x - 1)",
        last="filter(at, (x, i) -> NOT get(at, i + 1) <=> x + 1)",
    )
    spans = boundaries.select("text_no", "keeper", inline(arrays_zip("start", "last")))
    return stored(
        project(spans, "text_no", "start", "keeper", stop=f"last + {hasher.n_words}")
    )


def _remove_duplicate_spans(
    text: str, doc_id: int | None, repeats: list[list[int]] | None
) -> tuple:
    """Remove the word spans kept in an earlier document and return this document's result row."""
    n_words, repeats = len(text.encode().split()), repeats or []
    to_remove = [
        span for span in repeats if span[2] < (MAX_DOC_ID if doc_id is None else doc_id)
    ]
    repeated, removed = (
        merge_spans((a, b) for a, b, _ in group) for group in (repeats, to_remove)
    )
    # Each removed span includes the whitespace after its last word.
    starts = (
        [word.start() for word in re.finditer(WORD, text)] + [len(text)]
        if to_remove
        else []
    )
    spans = [(starts[start], starts[stop]) for start, stop in removed]
    counts = (
        sum(stop - start for start, stop in group) for group in (repeated, removed)
    )
    kept_ids = sorted({kept_id for _, _, kept_id in to_remove})
    return replace_spans(text, spans, ""), n_words, *counts, spans, kept_ids
