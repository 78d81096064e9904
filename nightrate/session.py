"""SparkSession factories tuned for the jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB because streaming state holds one row per listing, which exceeds the heap at scale.
CLUSTER_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_OPTIONS = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Calendar data compresses to about a byte per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
}


def cluster_session(app_name: str = "nightrate") -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``."""
    options = {**COMMON_OPTIONS, **CLUSTER_OPTIONS}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def create_local_session(
    cores: int, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    shuffle_options = {"spark.sql.shuffle.partitions": str(cores)}
    merged_options = {
        **COMMON_OPTIONS,
        **LOCAL_OPTIONS,
        **shuffle_options,
        **(options or {}),
    }
    builder = SparkSession.builder.appName("nightrate").master(f"local[{cores}]")
    return builder.config(map=merged_options).getOrCreate()
