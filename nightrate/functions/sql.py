"""Helpers for safely embedding identifiers and Python values in SQL expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

Scalar = str | float | int | bool | None

_PLAIN_TEXT = re.compile(r"[\w .,:/-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render a SQL literal, hex-encoding strings with characters the parser could misinterpret."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"({value}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    return f"({value})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Check whether ``value`` is in ``choices``, which may be empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def named_struct(**fields: str) -> str:
    """Build a struct from the given field expressions."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes structs into rows, with one column per field."""
    return f"inline(array({', '.join(structs)}))"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all the given columns are non-null."""
    null_checks = ", ".join(f"{quoted(column)} IS NULL" for column in columns)
    return f"(NOT array_contains(array({null_checks}), true))"


def null_column_names(columns: Iterable[str]) -> str:
    """Return an array of the names of the given columns that are null."""
    names = ", ".join(
        f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)" for name in columns
    )
    return f"array_compact(array({names}))"
