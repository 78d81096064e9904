"""Versioned tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new directory and is then committed by creating an empty marker file.
Nothing is renamed, overwritten or deleted, so this is also safe on object stores.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from nightrate.functions.sql import quoted
from nightrate.operators.columns import with_columns, project, union_all
from nightrate.operators.deduplication import deduplicate_by_key
from nightrate.operators.joins import measure, without_known
from nightrate.runtime import materialize
from nightrate.sources import files

# Tiered compaction merges this many deltas into one delta of the next tier. The directories to
# read and the rewrites per row therefore grow logarithmically with the number of writes.
MERGE_FACTOR = 8
MAX_LISTED_KEYS = 1_000


@dataclass(frozen=True)
class Version:
    """A committed write: a full snapshot if ``is_full``, otherwise a delta.

    It supersedes any earlier versions numbered ``first`` or higher.
    """

    number: int
    first: int
    is_full: bool
    tag: str
    path: str


class VersionStore:
    """Manages the numbered version directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def finished(self, tag: str = "*") -> list[Version]:
        """Return the committed versions, oldest first, optionally filtered by ``tag``."""
        return list(self._newest_first(tag))[::-1]

    def latest(self) -> Version | None:
        return next(self._newest_first(), None)

    def latest_tag(self) -> str:
        """Return the tag of the latest tagged version, or an empty string if there is none."""
        return next(
            (version.tag for version in self._newest_first() if version.tag), ""
        )

    def current(self) -> list[Version]:
        """Return the latest full snapshot and subsequent deltas, skipping superseded versions."""
        versions = []
        for version in self._newest_first():
            if not versions or version.number < versions[-1].first:
                versions.append(version)
            if version.is_full:
                break
        return versions[::-1]

    @contextmanager
    def writing(
        self, is_full: bool, tag: str = "", first: int | None = None
    ) -> Iterator[str]:
        """Yield the directory for a new version and commit it only if the block succeeds.

        If ``first`` is given, the version supersedes the deltas from that number onward.
        """
        if not all(character.isalnum() or character in ".-" for character in tag):
            raise ValueError(
                f"A tag has only letters, digits, dots and dashes, unlike {tag!r}"
            )
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        kind = "full" if is_full else f"part{first or ''}"
        name = f"{number:08d}_{kind}_{tag}_{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        files.write_text(self.spark, f"{self.path}/_done/{name}", "")

    def _newest_first(self, tag: str = "*") -> Iterator[Version]:
        for name in files.list_names_descending(
            self.spark, f"{self.path}/_done/*_*_{tag}_*"
        ):
            number, kind, version_tag, _ = name.split("_")
            first = int(kind[len("part") :] or number)
            yield Version(
                int(number), first, kind == "full", version_tag, f"{self.path}/{name}"
            )


class Table:
    """A Parquet table that supports replace, append and, given a ``key``, upsert.

    Upserts are merge-on-read: only the incoming rows are written. Reads keep the row with the
    highest ``precedence`` values for each key, breaking ties by the most recent write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.versions = VersionStore(spark, path)
        self.key = key
        self.precedence = precedence
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        """Return the current table contents. Later writes do not affect the returned DataFrame."""
        current_versions = self.versions.current()
        if not current_versions:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return self._read(current_versions)

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table contents with ``rows`` and return the saved data."""
        self._write(rows, True, tag)
        return self.read()

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows`` unless a write with the same non-empty ``tag`` is already committed."""
        if not (tag and self.versions.finished(tag)):
            self._add(rows, tag)

    def append_unseen(self, rows: DataFrame, dedup_keys: Sequence[str]) -> None:
        """Append only the ``rows`` that do not match an existing row on ``dedup_keys``.

        Rows are stored sorted by these columns, so the lookup can skip row groups that cannot
        contain a match. The write is skipped if the table exists and there are no new rows.
        """
        if self.exists():
            incoming = measure(rows)
            existing_df = self.read().filter(
                _build_pushdown_filter(incoming.rows, dedup_keys[0])
            )
            rows = materialize(without_known(incoming, existing_df, dedup_keys))
            if rows.isEmpty():
                return
        self._add(rows, order=dedup_keys)

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert or update ``rows``, which must be unique by key."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        self._add(rows, tag)

    def compact(self) -> None:
        """Rewrite the table as a single version so that reads are a plain scan."""
        current_versions = self.versions.current()
        if len(current_versions) > 1:
            self._write(self._read(current_versions), True, self.versions.latest_tag())

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        reader = self.spark.read.schema(
            self._schema or self.spark.read.parquet(paths[-1]).schema
        )
        if not self.key or len(paths) == 1:
            return reader.parquet(*paths)
        dfs = (
            with_columns(reader.parquet(path), _part=str(i))
            for i, path in enumerate(paths)
        )
        precedence = [*self.precedence, "_part"]
        deduplicated_df = deduplicate_by_key(
            union_all(dfs), self.key, precedence, hot_keys=False
        )
        return deduplicated_df.drop("_part")

    def _add(self, rows: DataFrame, tag: str = "", order: Sequence[str] = ()) -> None:
        sort_columns = list(map(quoted, order))
        self._write(
            rows.sortWithinPartitions(*sort_columns) if order else rows, False, tag
        )
        while versions_to_compact := _select_versions_to_compact(
            self.versions.current()
        ):
            merged_df = self._read(versions_to_compact)
            if order:
                merged_df = merged_df.orderBy(*sort_columns)
            self._write(merged_df, False, "", versions_to_compact[0].first)

    def _write(
        self, rows: DataFrame, is_full: bool, tag: str, first: int | None = None
    ) -> None:
        with self.versions.writing(is_full, tag, first) as version_dir:
            rows.write.parquet(version_dir)
        self._schema = rows.schema


def compute_tag(*inputs: object) -> str:
    """Compute a version tag by hashing the ``repr`` of ``inputs``."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]


def _select_versions_to_compact(versions: Sequence[Version]) -> Sequence[Version]:
    """Return the trailing deltas at or below the latest delta's tier, if enough to compact."""
    deltas = [version for version in versions if not version.is_full]
    spans = [version.number - version.first + 1 for version in deltas]
    n_candidates = len(
        list(takewhile(lambda span: span < 2 * spans[-1], reversed(spans)))
    )
    return deltas[-n_candidates:] if n_candidates >= MERGE_FACTOR else []


def _build_pushdown_filter(rows: DataFrame, name: str) -> Column:
    """Build a Parquet pushdown predicate covering every value of column ``name`` in ``rows``."""
    column = col(quoted(name))
    keys_df = project(rows, value=quoted(name)).dropna()
    keys = [
        row.value for row in keys_df.distinct().limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if len(keys) <= MAX_LISTED_KEYS:
        return column.isNull() | column.isin(keys)
    return column.isNull() | column.between(
        *keys_df.selectExpr("min(value)", "max(value)").first()
    )
