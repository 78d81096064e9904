"""Reproducible splits. A row's part depends on its key alone, never on order or layout."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from nightrate.functions.sql import literal, quoted
from nightrate.operators.columns import with_columns

SplitShares = Mapping[str, int]

# The percentage of keys in each part.
TRAIN_TEST_SHARES: SplitShares = {"train": 80, "test": 20}
TRAIN_VALIDATION_TEST_SHARES: SplitShares = {"train": 64, "validation": 16, "test": 20}

IS_TRAIN = "split = 'train'"


def key_hash(key: str, salt: str | int) -> str:
    """The first 32 bits of the MD5 digest of ``salt:key``, which any other tool can recompute."""
    digest = f"md5(concat({literal(f'{salt}:')}, CAST({key} AS STRING)))"
    return f"CAST(conv(left({digest}, 8), 16, 10) AS BIGINT)"


def hash_bucket(key: str, salt: str | int, n_buckets: int) -> str:
    """A bucket from ``key_hash``."""
    return f"CAST({key_hash(key, salt)} % {n_buckets} AS INT)"


def split_name(key: str, shares: SplitShares, seed: int) -> str:
    """The name of the part that ``key`` belongs to."""
    if sum(shares.values()) != 100:
        raise ValueError(f"Split shares must add up to 100, not {dict(shares)}")
    bucket = hash_bucket(key, seed, 100)
    *earlier, (last, _) = zip(shares, accumulate(shares.values()))
    cases = " ".join(
        f"WHEN {bucket} < {end} THEN {literal(part)}" for part, end in earlier
    )
    return f"(CASE {cases} ELSE {literal(last)} END)" if earlier else literal(last)


def fold_hash(key: str) -> str:
    """The number whose remainder is the fold of ``key``, however many folds there are."""
    return key_hash(key, "fold")


def fold_number(key: str, n_folds: int) -> str:
    """The cross-validation fold of ``key``, independent of its split."""
    return f"CAST({fold_hash(key)} % {n_folds} AS INT)"


def assign_split(
    rows: DataFrame, key: str, shares: SplitShares, seed: int
) -> DataFrame:
    """Add the column ``split``."""
    return with_columns(rows, split=split_name(quoted(key), shares, seed))
