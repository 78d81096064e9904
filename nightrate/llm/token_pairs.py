"""Encode the same bytes with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Both see the text with a leading space. Each distinct word in a block is encoded only once, which is
exact because neither tokenizer uses context across a space that follows a visible character.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightrate.llm.piece_model import SPACE_MARKER, PieceModel
from nightrate.llm.token_blocks import to_binary_array
from nightrate.llm.tokenization import DEFAULT_MODEL, read_tokenizer

DEFAULT_BYTE_BPE = "byte_bpe_50k.json"
WORDS_PER_CALL = 4096

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Tokens(NamedTuple):
    """The token ``ids`` of one text and their end offsets in bytes (``ends``)."""

    ids: np.ndarray
    ends: np.ndarray


class TokenizerPair:
    """Holds both serialized tokenizers. Each task builds its own instances on first use."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        self._byte_bpe = byte_bpe
        self._piece_model = piece_model
        bpe_config = json.loads(byte_bpe)
        sp_model = PieceModel.parse(piece_model)
        pre_tokenizer = bpe_config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self._by_word = (
            splits_words
            and not bpe_config["normalizer"]
            and sp_model.encodes_words_apart
        )
        bpe_vocab_size = len(bpe_config["model"]["vocab"]) + len(
            bpe_config["added_tokens"]
        )
        self.id_type = np.min_scalar_type(max(bpe_vocab_size, len(sp_model.pieces)))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        byte_bpe_path: str | None = None,
        piece_model_path: str | None = None,
    ) -> TokenizerPair:
        """Load both tokenizers, defaulting to the files in the local ``TOKENIZER_DIR``."""
        byte_bpe = read_tokenizer(spark, byte_bpe_path, DEFAULT_BYTE_BPE)
        return cls(byte_bpe, read_tokenizer(spark, piece_model_path, DEFAULT_MODEL))

    def word_starts(self, data: bytes) -> np.ndarray:
        """Return the offsets of spaces where splitting changes neither tokenizer's output."""
        byte_values = np.frombuffer(data, np.uint8)
        space_offsets = 2 + np.flatnonzero(
            (byte_values[2:-1] == ord(" ")) & self._by_word
        )
        last_byte = byte_values[space_offsets - 1]
        second_last_byte = byte_values[space_offsets - 2]
        # No character from U+0021 to U+007E or from U+00C0 to U+07FF is whitespace.
        is_ascii = (last_byte > 0x20) & (last_byte < 0x7F)
        is_two_byte_char = (second_last_byte > 0xC2) & (second_last_byte < 0xE0)
        return space_offsets[is_ascii | is_two_byte_char]

    def encode(self, texts: Sequence[bytes]) -> Iterator[tuple[Tokens, Tokens] | None]:
        """Return the A and B tokens for UTF-8 texts that already include the leading space.

        The result for a text is None if either side's tokens do not reproduce its bytes exactly.
        """
        data = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[self.word_starts(data)] = True
        # SentencePiece cannot encode a lone space, so keep a trailing one with the preceding word.
        is_start[offsets[1:] - 1] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = to_binary_array(
            np.frombuffer(data, np.uint8), np.diff(starts)
        ).dictionary_encode()

        a_ids, a_is_lossless = _encode_words(
            words.dictionary, self._encode_a, self._a_bytes
        )
        b_ids, b_is_lossless = _encode_words(
            words.dictionary, self._encode_b, self._b_bytes
        )
        word_codes = np.asarray(words.indices)
        first_word_indices = np.searchsorted(starts, offsets)
        is_lossless = np.logical_and.reduceat(
            (a_is_lossless & b_is_lossless)[word_codes], first_word_indices[:-1]
        )
        a_tokens = _group_tokens_by_text(
            a_ids.take(word_codes), first_word_indices, self._a_bytes
        )
        b_tokens = _group_tokens_by_text(
            b_ids.take(word_codes), first_word_indices, self._b_bytes
        )
        return (
            pair if lossless else None
            for pair, lossless in zip(zip(a_tokens, b_tokens), is_lossless)
        )

    def _encode_a(self, words: list[str]) -> Iterable[list[int]]:
        return [
            encoding.ids
            for encoding in self._a.encode_batch_fast(words, add_special_tokens=False)
        ]

    def _encode_b(self, words: list[str]) -> Iterable[list[int]]:
        return self._b.encode([word[1:] for word in words], num_threads=1)

    @cached_property
    def _a(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        tokenizer = Tokenizer.from_buffer(self._byte_bpe)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _a_bytes(self) -> pa.Array:
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(VISIBLE_BYTES)), 0x100)
        )
        tokens = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        return pa.array(
            [
                token.translate(codepoint_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    @cached_property
    def _b_bytes(self) -> pa.Array:
        def get_token_bytes(token_id: int) -> bytes:
            piece = self._b.id_to_piece(token_id)
            is_byte = self._b.is_byte(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        return pa.array(list(map(get_token_bytes, range(len(self._b)))))


def _encode_words(
    words: pa.Array,
    encode: Callable[[list[str]], Iterable[list[int]]],
    token_bytes: pa.Array,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each word's token ids and whether they decode back to the original bytes."""
    texts = np.asarray(words.cast(pa.string())).tolist()
    batches = (
        texts[start : start + WORDS_PER_CALL]
        for start in range(0, len(texts), WORDS_PER_CALL)
    )
    ids = pa.concat_arrays(
        [pa.array(encode(batch), pa.list_(pa.int32())) for batch in batches]
    )
    decoded_tokens = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
    return ids, np.asarray(pc.equal(pc.binary_join(decoded_tokens, b""), words))


def _group_tokens_by_text(
    ids_by_word: pa.ListArray, first_word_indices: np.ndarray, token_bytes: pa.Array
) -> Iterator[Tokens]:
    ids = np.asarray(ids_by_word.values)
    lengths = np.asarray(pc.binary_length(token_bytes))
    for start, end in pairwise(
        np.asarray(ids_by_word.offsets)[first_word_indices].tolist()
    ):
        yield Tokens(ids[start:end], lengths.take(ids[start:end]).cumsum())
