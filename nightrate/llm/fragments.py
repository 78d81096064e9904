"""Token alignment fragments, which form a monoid under composition.

Two tokenizations of a text have a *shared boundary* wherever both end a token at the same offset,
and the tokens between two shared boundaries form a group. A fragment holds the tokens that end in a
byte range. Those up to its first shared boundary are an open prefix, since their group may start
before the range; those after its last are an open suffix. Fragments of adjacent ranges compose by
merging the suffix of one with the prefix of the next, and composition is associative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nightrate.llm.token_pairs import Tokens


@dataclass(frozen=True, eq=False)
class AlignmentFragment:
    """Token ids ``a`` and ``b`` with their group ``sizes``, one row per tokenization.

    The first column of ``sizes`` is the open prefix and the last is the open suffix; the rest are
    closed groups. A fragment with no shared boundary has one column, which is open at both ends.
    """

    a: np.ndarray
    b: np.ndarray
    sizes: np.ndarray

    @classmethod
    def empty(cls) -> AlignmentFragment:
        """Return the empty fragment, the identity element for ``compose``."""
        return cls(
            np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros((2, 1), np.int64)
        )

    @classmethod
    def of_range(cls, a: Tokens, b: Tokens, start: int, stop: int) -> AlignmentFragment:
        """Build a fragment from the tokens whose end byte offset is in ``(start, stop]``."""
        slices = [
            slice(*tokens.ends.searchsorted((start, stop), "right"))
            for tokens in (a, b)
        ]
        a_ends = a.ends[slices[0]] - start
        b_ends = b.ends[slices[1]] - start
        end_counts = np.zeros(stop - start + 1, np.uint8)
        end_counts[a_ends] = 1
        end_counts[b_ends] += 1
        is_boundary = end_counts == 2
        return cls._cut_after(
            a.ids[slices[0]], b.ids[slices[1]], is_boundary[a_ends], is_boundary[b_ends]
        )

    def compose(self, other: AlignmentFragment) -> AlignmentFragment:
        """Merge this fragment with ``other``, which covers the immediately following byte range."""
        merged_group = self.sizes[:, -1:] + other.sizes[:, :1]
        sizes = np.hstack([self.sizes[:, :-1], merged_group, other.sizes[:, 1:]])
        return AlignmentFragment(
            np.append(self.a, other.a), np.append(self.b, other.b), sizes
        )

    @property
    def groups(self) -> np.ndarray:
        """The group sizes of a complete text, which starts at a boundary and has no open suffix."""
        return self.sizes[:, :-1]

    @property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the last tokens in each group, which end at the same byte offset."""
        a_ends, b_ends = self.groups.cumsum(axis=1)
        return self.a[a_ends - 1], self.b[b_ends - 1]

    def pack(self, id_dtype: np.dtype) -> bytes:
        """Serialize the token counts, token ids and a bitmap of the tokens that end a group."""
        is_boundary = np.zeros(len(self.a) + len(self.b), bool)
        a_ends, b_ends = self.groups.cumsum(axis=1)
        is_boundary[a_ends - 1] = is_boundary[len(self.a) - 1 + b_ends] = True
        lengths = np.array([len(self.a), len(self.b)], np.uint32)
        return b"".join(
            [
                lengths,
                np.append(self.a, self.b).astype(id_dtype),
                np.packbits(is_boundary),
            ]
        )

    @classmethod
    def unpack(cls, packed: bytes, id_dtype: np.dtype) -> AlignmentFragment:
        n_a, n_b = np.frombuffer(packed, np.uint32, 2).tolist()
        ids = np.frombuffer(packed, id_dtype, n_a + n_b, 8)
        is_boundary = np.unpackbits(
            np.frombuffer(packed, np.uint8, offset=8 + ids.nbytes)
        ).view(bool)
        return cls._cut_after(
            ids[:n_a], ids[n_a:], is_boundary[:n_a], is_boundary[n_a:]
        )

    @classmethod
    def _cut_after(
        cls,
        a: np.ndarray,
        b: np.ndarray,
        a_boundaries: np.ndarray,
        b_boundaries: np.ndarray,
    ) -> AlignmentFragment:
        last_indices = np.full((2, np.count_nonzero(a_boundaries) + 2), -1)
        last_indices[0, 1:-1], last_indices[0, -1] = (
            a_boundaries.nonzero()[0],
            len(a) - 1,
        )
        last_indices[1, 1:-1], last_indices[1, -1] = (
            b_boundaries.nonzero()[0],
            len(b) - 1,
        )
        return cls(a, b, last_indices[:, 1:] - last_indices[:, :-1])
