"""Utilities for text spans, represented as half-open ``(start, end)`` intervals."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge any that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[Span], replacement: str) -> str:
    """Merge the spans and replace each one in ``text`` with ``replacement``."""
    offsets = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
