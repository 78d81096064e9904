"""Stateful stream deduplication that avoids rescanning previously written rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from nightrate.operators.columns import with_columns, project
from nightrate.runtime import materialize
from nightrate.sources.tables import Table, VersionStore
from nightrate.streaming.runner import process_available_batches

# Number of salt buckets in the first deduplication pass, which spreads hot keys across tasks.
N_HASH_BUCKETS = 64


def write_deduplicated_stream(
    stream_df: DataFrame,
    dedup_keys: Sequence[str],
    table: Table,
    build_outputs: Callable[[DataFrame], Sequence[tuple[Table, DataFrame]]],
) -> DataFrame:
    """Deduplicate on ``dedup_keys``, append the results of ``build_outputs``, then read ``table``.

    Spark's state store tracks the keys already seen, so the cost of a batch does not grow with
    history. Appends are tagged with the batch ID and skipped if a restart replays the batch.

    The state is tied to the latest full snapshot of ``table``. If a batch job replaces the table or
    the checkpoint is lost, the stream starts over and bootstraps new state from that snapshot.
    Until it first catches up, appends are deduplicated against the target tables instead.
    """
    spark = table.spark
    versions = table.versions.current()
    snapshot = versions[0] if versions and versions[0].is_full else None
    checkpoint = f"_seen/{snapshot.number if snapshot else 0}"
    ready_markers = VersionStore(spark, f"{table.path}/{checkpoint}/trusted")

    def mark_state_ready() -> None:
        if not ready_markers.latest():
            with ready_markers.writing(is_full=True, tag=uuid.uuid4().hex):
                pass

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only updated when the batch is evaluated, which must happen exactly once.
        new_df = materialize(batch_df).filter("_is_new").drop("_is_new")
        ready_marker = ready_markers.latest()
        for target, output_df in build_outputs(new_df):
            if not ready_marker:
                target.append_unseen(output_df, dedup_keys)
            elif (
                not (output_df := materialize(output_df)).isEmpty()
                or not target.exists()
            ):
                target.append(output_df, f"{ready_marker.tag}.{batch_id}")

    input_df = with_columns(stream_df, _is_new="true")
    if snapshot:
        snapshot_df = spark.readStream.schema(table.read().schema).parquet(
            snapshot.path
        )
        existing_keys_df = project(snapshot_df, *dedup_keys, _is_new="false")
        input_df = input_df.unionByName(existing_keys_df, allowMissingColumns=True)
    salted_df = with_columns(
        input_df, _stripe=f"spark_partition_id() % {N_HASH_BUCKETS}"
    )
    partially_deduped_df = salted_df.dropDuplicates([*dedup_keys, "_stripe"]).drop(
        "_stripe"
    )

    if not versions:
        mark_state_ready()
    result = process_available_batches(
        partially_deduped_df.dropDuplicates(list(dedup_keys)),
        table,
        write_batch,
        checkpoint=checkpoint,
    )
    mark_state_ready()
    return result
