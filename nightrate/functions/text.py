"""Expressions for lists stored as delimited strings. Null is treated as an empty string."""

from __future__ import annotations

from nightrate.functions.sql import literal


def list_length(text: str) -> str:
    """Return the number of commas plus one, so an empty list has length 1."""
    return f"(coalesce(length({text}) - length(replace({text}, ',', '')), 0) + 1)"


def list_items(text: str) -> str:
    """Remove quotes and braces, then split on commas. Items are not trimmed."""
    return f"""split(translate(coalesce({text}, ''), '"{{}}', ''), ',')"""


def keyword_flag(text: str, keyword: str) -> str:
    """Return 1 if the text contains ``keyword`` as a case-insensitive substring."""
    return f"CAST(contains(lower(coalesce({text}, '')), {literal(keyword.lower())}) AS INT)"
