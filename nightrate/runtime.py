"""Session-level helpers: shared storage, checkpointing and concurrent Spark actions."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightrate.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
CONCURRENT_ACTIONS_CONF = "spark.nightrate.concurrentActions"
HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8_000

_checkpoint_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="nightrate-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/nightrate-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet, so downstream reads of a wide table can prune columns.

    Each call writes to a new directory, which is removed when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = make_scratch_path(spark)
    rows.write.parquet(scratch_dir, partitionBy=list(partition_by))
    files.remove_at_exit(spark, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Disable whole-stage codegen for stages whose methods are too large to JIT-compile.

    At around a hundred columns, the JVM interprets the generated code, which is several times
    slower. An existing limit on the session is left unchanged.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_CONF, str(MAX_COMPILED_METHOD_BYTES))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, to use cores that would otherwise be idle.

    The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_ACTIONS_CONF, "8"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, e.g. model scores; missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
