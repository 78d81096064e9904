"""SentencePiece encoding and decoding, with the ``tokenizers`` library as the backend.

Rows are encoded within their partitions, so there is no shuffle. The model file is read once,
through Spark's file systems, and is serialized with the tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightrate.llm.batches import map_texts
from nightrate.llm.character_map import CharacterMap, parse_precompiled_charsmap
from nightrate.llm.piece_model import BYTE, CONTROL, SPACE_MARKER, UNKNOWN, PieceModel
from nightrate.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 3 << 20
WORDS_PER_LINE = 64
LINES_PER_CALL = 512


def read_tokenizer(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the local ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not path and not tokenizer_dir:
        raise FileNotFoundError(
            f"Give a path, or set TOKENIZER_DIR to where {default_name} is"
        )
    return files.read_bytes(
        spark, path or f"file://{os.path.abspath(tokenizer_dir)}/{default_name}"
    )


class PieceCodec:
    """Encoder and decoder for a SentencePiece model. Each task builds its own tokenizer on first use.

    Raises ``ValueError`` for a model that cannot be rebuilt exactly.
    """

    def __init__(self, serialized: bytes, threads: int = 2):
        self.model = PieceModel.parse(serialized)
        self._serialized = serialized
        self._threads = threads
        self._by_word = self.model.encodes_words_apart

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, threads: int = 2
    ) -> PieceCodec:
        """Load the model at ``path``, defaulting to the one in the local ``TOKENIZER_DIR``."""
        return cls(read_tokenizer(spark, path, DEFAULT_MODEL), threads)

    @property
    def digest(self) -> str:
        """SHA-256 hex digest that identifies the model file."""
        return hashlib.sha256(self._serialized).hexdigest()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's token ids, encoding each distinct word only once if the model allows."""
        if not self._by_word:
            return [np.array(ids, np.int32) for ids in self._encode_whole(texts)]

        words = _split_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        is_plain = np.array(
            pc.match_substring_regex(distinct_words, f"^[^ {SPACE_MARKER}]+$")
        )
        plain_ids = self._encode_plain(distinct_words.filter(is_plain))
        fallback_ids = pa.array(
            self._encode_each(distinct_words.filter(~is_plain).to_pylist()),
            plain_ids.type,
        )
        inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        ids = pa.concat_arrays([plain_ids, fallback_ids]).take(
            inverse_order[dict_encoded.indices]
        )
        flat_ids = np.asarray(ids.values)
        text_offsets = ids.offsets.take(words.offsets).to_pylist()
        return [flat_ids[start:end] for start, end in pairwise(text_offsets)]

    def has_parity(
        self, texts: Sequence[str], encoded: Sequence[np.ndarray]
    ) -> list[bool]:
        """Check whether the ``sentencepiece`` library produces the same ids for each full text."""
        expected = self._original.encode_as_numpy(
            list(texts), num_threads=self._threads
        )
        return list(map(np.array_equal, encoded, expected))

    def decode(self, ids: pa.Array | Sequence[int]) -> str | None:
        """Decode ``ids`` to text, skipping control pieces. Return None if any id is invalid."""
        ids = np.asarray(ids)
        if not ((ids >= 0) & (ids < len(self.model.pieces))).all():
            return None
        try:
            text = str(self._surfaces.take(ids.astype(np.int32)).buffers()[2], "utf-8")
        except UnicodeDecodeError:
            return self._tokenizer.decode(
                [i for i in ids if self.model.types[i] != CONTROL]
            )
        return text.removeprefix(" ") if self.model.add_dummy_prefix else text

    def _encode_whole(self, texts: Sequence[str]) -> Iterator[list[int]]:
        """Normalize and encode full texts. A text normalized to empty may keep its dummy prefix."""
        keeps_prefix = (
            self.model.add_dummy_prefix and not self.model.remove_extra_whitespaces
        )
        prefix_ids = [
            token.id for token in self._tokenizer.model.tokenize(SPACE_MARKER)
        ]
        encoded = self._encode_each(list(map(self._character_map.apply, texts)))
        for text, ids in zip(texts, encoded):
            yield prefix_ids if text and not ids and keeps_prefix else ids

    def _encode_each(self, texts: Sequence[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), LINES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + LINES_PER_CALL]
            )
            yield from (encoding.ids for encoding in encodings)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode space-free words by joining them into lines and splitting the ids at space markers."""
        line_offsets = [*range(0, len(words), WORDS_PER_LINE), len(words)]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, words), " "
        ).to_pylist()
        ids = np.fromiter(chain.from_iterable(self._encode_each(lines)), np.int32)
        is_word_start = np.array(
            pc.starts_with(pa.array(self.model.pieces), SPACE_MARKER)
        )
        return pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_word_start[ids]), len(ids)), ids
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        return self.model.tokenizer()

    @cached_property
    def _character_map(self) -> CharacterMap:
        return CharacterMap(parse_precompiled_charsmap(self.model.charsmap))

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _surfaces(self) -> pa.Array:
        def get_surface_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return (
                {CONTROL: "", UNKNOWN: " ⁇ "}
                .get(piece_type, piece.replace(SPACE_MARKER, " "))
                .encode()
            )

        return pa.array(
            list(map(get_surface_bytes, self.model.pieces, self.model.types))
        )


def encode_documents(
    docs: DataFrame,
    codec: PieceCodec,
    passthrough_cols: Sequence[str] = ("doc_id",),
    verify: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode ``docs``, returning ``passthrough_cols``, ``token_ids`` and two validation flags.

    The output has one row per input row, including duplicates. A null or empty text has no ids.
    ``parity`` is true if the ``sentencepiece`` library produces the same ids for the full text, and
    ``round_trip`` is true if the ids decode back to it. Both are null when ``verify`` is false;
    verification accounts for most of the cost. Output columns replace passthrough columns of the
    same name. Texts are never truncated, and empty input returns no rows. A smaller ``block_bytes``
    uses less memory and takes longer, without changing the result.
    """

    def encode_batch(texts: list[str]) -> Iterator[tuple]:
        encoded = codec.encode(texts)
        if not verify:
            return ((ids, None, None) for ids in encoded)
        round_trip_flags = (
            codec.decode(ids) == text for ids, text in zip(encoded, texts)
        )
        return zip(encoded, codec.has_parity(texts, encoded), round_trip_flags)

    schema = "token_ids array<int>, parity boolean, round_trip boolean"
    return map_texts(docs, encode_batch, schema, passthrough_cols, n_bytes=block_bytes)


def decode_tokens(token_ids: Column | str, codec: PieceCodec) -> Column:
    """Decode an array of token ids to text, or to null if the array is null or has an invalid id.

    Invalid byte sequences become U+FFFD. As in any SentencePiece model, a literal ``▁`` in the
    original text is decoded as a space.
    """

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = [codec.decode(row.values) if row.is_valid else None for row in rows]
        return pa.array(texts, pa.string())

    return decode(token_ids)


def _split_words(texts: Sequence[str]) -> pa.ListArray:
    """Split each text's UTF-8 bytes at every space that follows a word and does not end the text."""
    encoded = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    data = np.frombuffer(bytearray().join([*encoded, b"."]), np.uint8)
    is_space = data == ord(" ")
    is_delimiter = is_space & ~np.roll(
        is_space | (data == SPACE_MARKER.encode()[-1]), 1
    )
    is_delimiter[offsets] = is_delimiter[offsets - 1] = False
    # 0xFF never occurs in UTF-8, so it is a safe delimiter.
    data[is_delimiter] = 0xFF
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pc.split_pattern(
        pa.Array.from_buffers(pa.binary(), len(texts), buffers), b"\xff"
    )
