"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations


def weekend_flag(date: str) -> str:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return f"CAST(weekday({date}) >= 5 AS INT)"


def season_flag(week: str, first_week: int, last_week: int) -> str:
    """Return 1 from ``first_week`` to ``last_week``, inclusive. The range may wrap the year end."""
    operator = "AND" if first_week <= last_week else "OR"
    return f"CAST({week} >= {first_week} {operator} {week} <= {last_week} AS INT)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return f"({midnight} + make_dt_interval(0, hour({timestamp})))"
