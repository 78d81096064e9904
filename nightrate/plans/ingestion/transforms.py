"""Validate and cast CSV records, and land each export exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightrate.functions.parsing import (
    parse_flag,
    integer,
    is_date,
    money,
    null_if_missing,
)
from nightrate.functions.sql import literal, quoted
from nightrate.operators.columns import with_columns, project
from nightrate.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    land_exports,
    read_records,
    typed_fields,
)
from nightrate.sources.schemas import CALENDAR_EXPORT, LISTINGS
from nightrate.sources.tables import Version, VersionStore


@dataclass(frozen=True)
class ExportFormat:
    """The cast expressions and rejection rules for one type of CSV export."""

    fields: Mapping[str, str]
    faults: Mapping[str, str]
    multiline: bool

    def records(self, spark: SparkSession, *batches: Version) -> DataFrame:
        """Read landed batches as strings, adding a rejection ``reason`` to invalid records."""
        rules = {
            "wrong_field_count": f"{CORRUPT_RECORD_COLUMN} IS NOT NULL",
            **self.faults,
        }
        cases = " ".join(
            f"WHEN {condition} THEN {literal(name)}"
            for name, condition in rules.items()
        )
        paths = [f"{batch.path}/csv" for batch in batches]
        raw_df = read_records(spark, paths, list(self.fields), self.multiline)
        return with_columns(raw_df, reason=f"CASE {cases} END")

    def accepted(self, records: DataFrame) -> DataFrame:
        """Return the valid records, cast to their target types."""
        return project(records.filter("reason IS NULL"), **self.fields)

    def rejected(self, records: DataFrame) -> DataFrame:
        """Return invalid records with their reason, as raw text if corrupt and JSON otherwise."""
        json_expr = f"to_json(struct({', '.join(map(quoted, self.fields))}))"
        invalid_df = records.filter("reason IS NOT NULL")
        return project(
            invalid_df,
            "reason",
            record=f"coalesce({CORRUPT_RECORD_COLUMN}, {json_expr})",
        )

    def texts(self, records: DataFrame) -> DataFrame:
        """Return records with the expected field count as strings, with missing values as null."""
        well_formed_df = records.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL")
        return project(
            well_formed_df,
            **{name: null_if_missing(quoted(name)) for name in self.fields},
        )


CALENDAR_FORMAT = ExportFormat(
    fields={
        **typed_fields(CALENDAR_EXPORT),
        "date": "try_cast(date AS DATE)",
        "available": parse_flag("available"),
        "price": money("price"),
    },
    faults={
        "unreadable_id": f"{integer('listing_id')} IS NULL",
        "unreadable_date": f"NOT {is_date('date')}",
    },
    multiline=False,
)

LISTING_FORMAT = ExportFormat(
    fields=typed_fields(LISTINGS),
    faults={"unreadable_id": f"{integer('id')} IS NULL"},
    multiline=True,
)


def land_new_exports(
    exports: DataFrame, export_format: ExportFormat, landing: VersionStore
) -> list[Version]:
    """Write any new exports to the landing zone as one batch and return all batches.

    A batch is committed together with its file ids, so no export is landed twice.
    """
    existing_batches = landing.finished()
    if existing_batches:
        landed_ids = landing.spark.read.parquet(
            *(f"{batch.path}/ids" for batch in existing_batches)
        )
        exports = exports.join(landed_ids, "file_id", "left_anti")
        if exports.isEmpty():
            return existing_batches
    with landing.writing(is_full=False) as version_dir:
        land_exports(exports, list(export_format.fields), f"{version_dir}/csv")
        exports.select("file_id").write.parquet(f"{version_dir}/ids")
    return landing.finished()
