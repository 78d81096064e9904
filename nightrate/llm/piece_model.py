"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Field numbers and enum values from the public sentencepiece_model.proto.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
WHITESPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARSMAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a model file. A piece's id is its index."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    algorithm: int
    byte_fallback: bool
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse the protobuf, raising ``ValueError`` if the model cannot be converted exactly."""
        try:
            fields = list(_iter_protobuf_fields(serialized))
            pieces = [
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == PIECES
            ]
            trainer = dict(_iter_protobuf_fields(dict(fields).get(TRAINER_SPEC, b"")))
            normalizer = dict(
                _iter_protobuf_fields(dict(fields).get(NORMALIZER_SPEC, b""))
            )
            model = cls(
                pieces=tuple(piece[PIECE_TEXT].decode() for piece in pieces),
                scores=tuple(piece.get(PIECE_SCORE, 0.0) for piece in pieces),
                types=tuple(piece.get(PIECE_TYPE, NORMAL) for piece in pieces),
                algorithm=trainer.get(MODEL_TYPE, UNIGRAM),
                byte_fallback=bool(trainer.get(BYTE_FALLBACK, False)),
                charsmap=normalizer.get(CHARSMAP, b""),
                add_dummy_prefix=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
                remove_extra_whitespaces=bool(
                    normalizer.get(REMOVE_EXTRA_WHITESPACES, True)
                ),
            )
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("Not a SentencePiece model") from error
        if model.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in model.types:
            raise ValueError(
                "Only unigram and BPE models with an unknown piece are supported"
            )
        if set(model.types) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("User-defined and unused pieces are not supported")
        if trainer.get(WHITESPACE_AS_SUFFIX) or not normalizer.get(
            ESCAPE_WHITESPACES, True
        ):
            raise ValueError("Only models that mark the start of a word are supported")
        return model

    @property
    def encodes_words_apart(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the whole text."""
        has_multiword_pieces = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        marks_word_starts = self.add_dummy_prefix and SPACE_MARKER in self.pieces
        return marks_word_starts and not has_multiword_pieces and not self.charsmap

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent ``Tokenizer`` for text already normalized with ``charsmap``.

        Control tokens in the input are treated as ordinary text.
        """
        tokenizer = self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        steps = []
        if self.remove_extra_whitespaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )

        steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        if self.add_dummy_prefix:
            steps.append(decoders.Strip(" ", left=1))
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer

    def _unigram(self) -> Tokenizer:
        """Build a unigram tokenizer, preventing the library from matching special pieces in text.

        Special pieces are prefixed with a space, which never occurs in normalized text. Byte pieces
        must keep their names, so literal occurrences are split before their last character.
        """
        vocab = [
            (piece if piece_type in (NORMAL, BYTE) else f" {piece}", score)
            for piece, score, piece_type in zip(self.pieces, self.scores, self.types)
        ]
        tokenizer = Tokenizer(
            models.Unigram(vocab, self.types.index(UNKNOWN), self.byte_fallback)
        )
        if self.byte_fallback:
            byte_piece_end = Regex("(?<=<0x[0-9A-F]{2})>")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_piece_end, "merged_with_next"
            )
        return tokenizer

    def _bpe(self) -> Tokenizer:
        """Build a BPE tokenizer with a merge for every pair of pieces that forms another piece.

        Merges are ranked by the merged piece's score. On ties, such as runs of spaces,
        SentencePiece picks the leftmost pair. Ranking longer left pieces first has the same effect.
        """
        normal_scores = {
            piece: score
            for piece, score, piece_type in zip(self.pieces, self.scores, self.types)
            if piece_type == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score in normal_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in normal_scores and piece[split:] in normal_scores
        )
        model = models.BPE(
            {piece: piece_id for piece_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.pieces[self.types.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
        return Tokenizer(model)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            if wire_type == 2:
                length, offset = _read_varint(message, offset)
                struct_format = f"{length}s"
            else:
                struct_format = {1: "<d", 5: "<f"}[wire_type]
            [value] = struct.unpack_from(struct_format, message, offset)
            offset += struct.calcsize(struct_format)
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
