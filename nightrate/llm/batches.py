"""Helpers for applying Python functions to size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightrate.operators.columns import select_columns

SLICE_BYTES = 1 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
CELL_SCHEMA = "cell bigint, value double"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    The default is 64 MB, and every task holds several off-heap copies of a batch.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, "4m")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``n_bytes`` in ``column``, not counting each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        starts = np.flatnonzero(np.diff(end_offsets // n_bytes, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so reused workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or merge the input into batches of about ``n_bytes``."""
    buffer, buffered_bytes = [], 0
    for chunk in slice_text_batches(batches, min(n_bytes, SLICE_BYTES)):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= n_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    keep: Sequence[str],
    given: Sequence[str] = (),
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text`` and return the ``keep`` columns followed by the ``schema`` columns.

    ``func`` receives a list of complete texts totalling about ``n_bytes``, with nulls replaced by
    empty strings, plus one list per ``given`` column. It returns one tuple per text. A computed
    column replaces a ``keep`` column of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    computed_schema = StructType.fromDDL(schema)
    keep = [name for name in keep if name.lower() not in computed_schema.names]
    row_type = pa.struct(to_arrow_schema(computed_schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, n_bytes):
            inputs = [batch["text"].fill_null(""), *batch.select(given).columns]
            results = pa.array(
                list(func(*(array.to_pylist() for array in inputs))), row_type
            )
            columns = [*batch.select(keep).columns, *results.flatten()]
            yield pa.record_batch(columns, names=[*keep, *row_type.names])
        release_memory()

    input_df = select_columns(df, list(dict.fromkeys([*keep, *given, "text"])))
    return input_df.mapInArrow(
        map_partition,
        StructType([*(df.schema[name] for name in keep), *computed_schema]),
    )


def sum_arrays(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``func`` produces from the batches of ``df``.

    Each task computes a partial sum and Spark aggregates those, so only one array is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = sum(func(batches), np.zeros(shape))
        nonzero_indices = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sums.take(nonzero_indices)}
        )

    return sum_cells(df.mapInArrow(sum_partition, CELL_SCHEMA), shape)


def sum_cells(partial_sums_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``value`` by the flat index ``cell`` into a dense array of the given ``shape``."""
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.put(cell_sums["cell"].to_numpy(), cell_sums["value"].to_numpy())
    return total
