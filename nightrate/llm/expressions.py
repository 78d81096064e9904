"""Help with expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    An expression that is used inside a lambda is otherwise computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
