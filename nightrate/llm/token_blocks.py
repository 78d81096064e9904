"""A tokenized corpus stored as dictionary-encoded blocks of documents.

Each word is stored once per block, regardless of its frequency. Word counts and lookups therefore
shuffle dictionaries instead of tokens, and the most frequent word does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from nightrate.llm.batches import limit_arrow_batch_size, rebatch
from nightrate.llm.storage import stored
from nightrate.runtime import materialize

# Larger blocks need fewer dictionary entries per token.
BLOCK_BYTES = 16 << 20

# End-of-document marker. It is uppercase so that it cannot collide with a lowercased word.
END_WORD = "END"

_BLOCK_SCHEMA = """
    doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, words string, slots binary
"""


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents. ``slots`` holds each token's dictionary index; 0 is ``END_WORD``."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> TokenBlock:
        doc_ids, held_out, lengths = (
            batch[name][row_index].values for name in ("doc_ids", "held_out", "lengths")
        )
        slots = pa.decompress(
            batch["slots"][row_index].as_buffer(), 4 * lengths.sum().as_py(), "zstd"
        )
        return cls(
            doc_ids,
            np.array(held_out),
            np.array(lengths),
            np.frombuffer(slots, np.int32),
        )

    @property
    def is_training(self) -> np.ndarray:
        """Boolean mask of the tokens that belong to training documents."""
        return np.repeat(~self.held_out, self.lengths)


def tokenize(
    docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize ``docs`` into materialized blocks with a ``block_no`` and space-separated ``words``.

    A text's tokens are its words, with ASCII letters lowercased, followed by ``END_WORD``.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, block_bytes):
            lowercased = pc.ascii_lower(batch["text"].fill_null("")).cast(pa.string())
            terminated = pc.ascii_ltrim_whitespace(
                pc.binary_join_element_wise(lowercased, END_WORD, " ")
            )
            tokens = pc.ascii_split_whitespace(terminated)
            encoded = pa.concat_arrays(
                [pa.array([END_WORD]), tokens.flatten()]
            ).dictionary_encode()
            slots = np.asarray(encoded.indices)[1:].tobytes()
            yield pa.record_batch(
                {
                    "doc_ids": to_single_row_list(batch["doc_id"]),
                    "held_out": to_single_row_list(batch["held_out"]),
                    "lengths": to_single_row_list(tokens.value_lengths()),
                    "words": pc.binary_join(
                        to_single_row_list(encoded.dictionary), " "
                    ),
                    "slots": pa.array([pa.compress(slots, "zstd", asbytes=True)]),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    held_out_col = coalesce(held_out, lit(False)).alias("held_out")
    blocks = docs.select(col("doc_id").cast("bigint"), held_out_col, "text").mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    # Use a checkpoint: rows can be megabytes each, and Parquet is read thousands of rows at a time.
    return stored(
        blocks.withColumn("block_no", monotonically_increasing_id()), materialize
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[TokenBlock, pa.Array]]:
    """Yield each block in a task's batches, together with its dictionary."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            words = pc.split_pattern(batch["words"].slice(row_index, 1), " ").flatten()
            yield TokenBlock.read(batch, row_index), words


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the bytes of ``values`` into a binary array with elements of the given ``lengths``."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap ``values`` in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)
