"""Parsers for scraped text. Input that does not exactly match the expected format yields null."""

from __future__ import annotations

from nightrate.functions.sql import is_in

PLAIN_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
SIGNED_NUMBER = rf"[+-]?{PLAIN_NUMBER}(?:[eE][+-]?[0-9]+)?"
SIGNED_INTEGER = r"[+-]?[0-9]+"

# Strings that represent missing values in CSV exports.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text, including any trailing newline, matches ``pattern``."""
    return rf"({text} RLIKE r'\A{pattern}\z')"


def parse_flag(text: str) -> str:
    """Return 1 if the text is exactly ``t``, otherwise 0 (including for null)."""
    return f"CAST({text} <=> 't' AS INT)"


def money(text: str) -> str:
    """Parse ``$1,250.00`` as 1250.0. The first character is always treated as a currency symbol."""
    return _cast_if_matches(_strip_currency_format(text), PLAIN_NUMBER, "DOUBLE")


def parse_money_fast(text: str) -> str:
    """Parse like ``money`` without a regex. The expression is longer but faster on large tables.

    A plain cast also accepts signs, padding, words, suffixes, exponents and hexadecimal numbers.
    Requiring a digit at both ends rejects all but the last two, which contain an ``e`` or ``x``.
    """
    amount = _strip_currency_format(text)
    last_byte = f"substr(binary({_strip_currency_format(text)}), -1)"
    checks = (
        f"{amount} >= '0'",
        f"{amount} < ':'",
        f"{last_byte} >= binary('0')",
        f"{last_byte} <= binary('9')",
        *(f"NOT contains({amount}, '{letter}')" for letter in "eExX"),
    )
    return f"IF({' AND '.join(checks)}, try_cast({amount} AS DOUBLE), NULL)"


def percent(text: str) -> str:
    """Parse ``34%`` as 34.0."""
    return _cast_if_matches(f"replace({text}, '%', '')", PLAIN_NUMBER, "DOUBLE")


def number(text: str) -> str:
    """Parse a signed decimal number with an optional exponent."""
    return _cast_if_matches(text, SIGNED_NUMBER, "DOUBLE")


def integer(text: str) -> str:
    """Parse a signed 64-bit integer."""
    return _cast_if_matches(text, SIGNED_INTEGER, "BIGINT")


def leading_year(text: str) -> str:
    """Parse the first four characters, which must all be digits, as a year."""
    return _cast_if_matches(f"left({text}, 4)", "[0-9]{4}", "INT")


def is_date(text: str) -> str:
    """Check whether the text is a valid yyyy-MM-dd date. The result is never null.

    A plain cast also accepts short fields, padding and a trailing time. Requiring ten bytes,
    both dashes in position and a final digit rejects those, and is much cheaper than running
    a regex on every calendar row.
    """
    return f"(try_cast({text} AS DATE) IS NOT NULL AND {_has_date_format(text)})"


def parse_iso_date(text: str) -> str:
    """Parse the text as a date if it satisfies ``is_date``."""
    return f"IF({_has_date_format(text)}, try_cast({text} AS DATE), NULL)"


def null_if_missing(text: str) -> str:
    """Replace empty strings and missing-value markers with null."""
    return f"IF({is_in(text, MISSING_MARKERS)}, NULL, {text})"


def _strip_currency_format(text: str) -> str:
    return f"substr(replace({text}, ',', ''), 2)"


def _has_date_format(text: str) -> str:
    fifth_byte, eighth_byte, tenth_byte = (
        f"substr(binary({text}), {pos}, 1)" for pos in (5, 8, 10)
    )
    checks = (
        f"octet_length({text}) = 10",
        f"{fifth_byte} = binary('-')",
        f"{eighth_byte} = binary('-')",
        f"{tenth_byte} >= binary('0')",
        f"{tenth_byte} <= binary('9')",
    )
    return " AND ".join(checks)


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"IF({full_match(text, pattern)}, try_cast({text} AS {data_type}), NULL)"
