"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from nightrate.sources.tables import Table


def process_available_batches(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    checkpoint: str = "_checkpoint",
) -> DataFrame:
    """Call ``write_batch`` with each available micro-batch and its ID, then read ``table``.

    Progress is stored under ``checkpoint`` in the table directory. The last batch may be replayed
    after a restart, so ``write_batch`` must be idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/{checkpoint}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No data has arrived yet. Write an empty batch to initialize the table schema.
        write_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), -1)
    return table.read()


def upsert_stream_totals(totals_df: DataFrame, table: Table) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into ``table``.

    The rows are running totals rather than increments, so replaying a batch does not double count.
    """
    return process_available_batches(
        totals_df, table, lambda batch_df, _: table.upsert(batch_df), "update"
    )
