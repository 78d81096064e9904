"""Read input tables from a data directory using their declared schemas."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from nightrate.functions.sql import quoted
from nightrate.operators.columns import project, require_columns
from nightrate.operators.profiling import compute_content_digest
from nightrate.runtime import materialize_columns
from nightrate.sources import files
from nightrate.sources.csv_files import read_csv
from nightrate.sources.schemas import CSV_TABLES, TABLES, to_ddl

BATCH_BYTES_CONF = "spark.nightrate.streamBatchBytes"

_conversion_lock = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or directory.

    CSV is parsed once per session and then read from a Parquet copy in the shared directory.
    Raises ``SchemaError`` if a declared column is missing. Extra columns are ignored.
    """
    path = _find_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return _get_parquet_copy(spark, data_dir, name)

    df = spark.read.parquet(path)
    schema = TABLES[name]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, path)
    casts = {
        column: f"CAST({quoted(column)} AS {dtype})" for column, dtype in schema.items()
    }
    return project(df, **casts)


def compute_table_signature(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return compute_content_digest(
        reader.load(_find_table_path(spark, data_dir, name)).drop("content")
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` as a stream that picks up new files as they arrive."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} has no Parquet table {name}")
    is_folder = files.is_folder(spark, path)
    if not is_folder or any(files.list_names_descending(spark, f"{path}/[^_.]*")):
        require_columns(spark.read.parquet(path), TABLES[name], path)

    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    reader = reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(256 << 30))
    )
    # The streaming file source only accepts a single file if it is given as a glob pattern.
    return reader.parquet(path if is_folder else f"{data_dir}/{{{name}.parquet}}")


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for extension in ("parquet", "csv") if name in CSV_TABLES else ("parquet",):
        if files.exists(spark, path := f"{data_dir}/{name}.{extension}"):
            return path
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def _get_parquet_copy(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return a Parquet copy of a CSV table, reused within the session via a temporary view."""
    view = quoted(f"nightrate_{name}_{compute_table_signature(spark, data_dir, name)}")
    with _conversion_lock:
        if not spark.catalog.tableExists(view):
            path = _find_table_path(spark, data_dir, name)
            df = read_csv(spark, path, CSV_TABLES[name], multiline=name != "calendar")
            materialize_columns(df).createTempView(view)
    return spark.table(view)
