"""Ingestion jobs for the listing and calendar CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.coercion import (
    cast_columns,
    get_inferred_types,
    profile_numeric_columns,
)
from nightrate.operators.deduplication import deduplicate_by_key
from nightrate.plans.ingestion.transforms import (
    CALENDAR_FORMAT,
    LISTING_FORMAT,
    ExportFormat,
    land_new_exports,
)
from nightrate.runtime import run_concurrently
from nightrate.sources.inputs import read_table
from nightrate.sources.tables import Table
from nightrate.sources.workspace import Workspace


def ingest_calendar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load calendar exports into the typed ``ingested_calendar`` table.

    Invalid records are written to ``quarantine/calendar_files``. A rerun loads only new exports.
    """
    workspace = Workspace(spark, output_dir)
    table = workspace.table("ingested_calendar")
    _ingest_exports(workspace, data_dir, "calendar_files", CALENDAR_FORMAT, table)
    return table.read()


def ingest_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load listing exports into ``ingested_listings``, keeping the latest scrape per id.

    Invalid records are written to ``quarantine/listing_files``. A rerun loads only new exports.
    """
    workspace = Workspace(spark, output_dir)
    table = workspace.table(
        "ingested_listings", key=["id"], precedence=["last_scraped"]
    )
    _ingest_exports(workspace, data_dir, "listing_files", LISTING_FORMAT, table)
    return table.read()


def coerce_numeric_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast listing export columns whose values all parse as numbers; return the type profile.

    The converted records are saved as ``coerced_listings``. Zipcodes remain strings to
    preserve leading zeros.
    """
    workspace = Workspace(spark, output_dir)
    exports = read_table(spark, data_dir, "listing_files")
    batches = land_new_exports(
        exports, LISTING_FORMAT, workspace.versions("landing/listing_files")
    )
    raw_df = LISTING_FORMAT.texts(LISTING_FORMAT.records(spark, *batches))
    profile = workspace.save(
        "column_types", profile_numeric_columns(raw_df, keep_text=["zipcode"])
    )
    workspace.save(
        "coerced_listings", cast_columns(raw_df, get_inferred_types(profile))
    )
    return profile


def _ingest_exports(
    workspace: Workspace,
    data_dir: str,
    source: str,
    export_format: ExportFormat,
    table: Table,
) -> None:
    """Land new exports, then idempotently append each batch to the target and quarantine tables."""
    spark = workspace.spark
    quarantine = workspace.table(f"quarantine/{source}")
    exports = read_table(spark, data_dir, source)
    for batch in land_new_exports(
        exports, export_format, workspace.versions(f"landing/{source}")
    ):
        tag = f"delivery-{batch.number}"
        if table.versions.finished(tag) and quarantine.versions.finished(tag):
            continue
        records = export_format.records(spark, batch)
        valid_df = export_format.accepted(records)
        if table.key:
            valid_df = deduplicate_by_key(valid_df, table.key, table.precedence)
        run_concurrently(
            spark,
            partial(table.append, valid_df, tag),
            partial(quarantine.append, export_format.rejected(records), tag),
        )
