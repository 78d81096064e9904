"""Exclusive prefix sums over groups of any size, with the ranges materialized by ``stored``."""

from __future__ import annotations

from functools import partial

from nightrate.llm.storage import stored
from nightrate.operators import ordering

exclusive_prefix_sums = partial(ordering.sums_before, store=stored)
