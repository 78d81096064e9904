"""Categorical encoding expressions. String comparisons are exact."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from nightrate.functions.sql import literal, is_in


def indicator(value: str, category: str) -> str:
    """Return 1 if the value equals ``category``, otherwise 0 (including for null)."""
    return f"CAST({value} <=> {literal(category)} AS INT)"


def ordinal_encode(value: str, levels: Sequence[str]) -> str:
    """Return the value's 1-based position in ``levels``, or null if it is not found."""
    cases = " ".join(
        f"WHEN {literal(level)} THEN {rank}" for rank, level in enumerate(levels, 1)
    )
    return f"(CASE {value} {cases} END)"


def group_other_categories(
    value: str, categories: Iterable[str], other_label: str
) -> str:
    """Replace values that are not in ``categories`` with ``other_label``."""
    return f"IF({is_in(value, categories)}, {value}, {literal(other_label)})"
