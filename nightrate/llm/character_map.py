"""Parsing and applying the precompiled normalisation rules of a SentencePiece model.

The ``tokenizers`` library can also read these rules, but it applies them per grapheme and drops
combining marks. This module follows SentencePiece in using the longest match at each position.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping

# Bit flags of a 32-bit double-array trie unit. The low byte is a label and the rest is an offset.
HAS_VALUE = 1 << 8
IS_FAR = 1 << 9
IS_VALUE = 1 << 31


class CharacterMap:
    """Applies string replacement ``rules`` from left to right, longest match first."""

    def __init__(self, rules: Mapping[str, str]):
        self._rules = rules
        self._longest = max(map(len, rules), default=1)
        self._singles = {ord(old): new for old, new in rules.items() if len(old) == 1}
        continuation_chars = re.escape(
            "".join(sorted({char for old in rules for char in old[1:]}))
        )
        self._cluster = re.compile(
            f"(?s)(.[{continuation_chars}]+)" if continuation_chars else "(?!)"
        )

    def apply(self, text: str) -> str:
        """Normalise ``text``, scanning only the clusters that could match a multi-character rule."""
        parts = self._cluster.split(text)
        parts[::2] = [part.translate(self._singles) for part in parts[::2]]
        parts[1::2] = ["".join(self._walk(cluster)) for cluster in parts[1::2]]
        return "".join(parts)

    def _walk(self, cluster: str) -> Iterator[str]:
        start = 0
        while start < len(cluster):
            candidate = cluster[start : start + self._longest]
            while len(candidate) > 1 and candidate not in self._rules:
                candidate = candidate[:-1]
            yield self._rules.get(candidate, candidate)
            start += len(candidate)


def parse_precompiled_charsmap(charsmap: bytes) -> dict[str, str]:
    """Parse the rules in ``charsmap``: a length-prefixed trie, then null-terminated replacements."""
    if not charsmap:
        return {}
    [n_bytes] = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{n_bytes // 4}I", charsmap, 4)
    replacements = charsmap[4 + n_bytes :]

    # A child's position is its parent's base XOR the child's label.
    labels_by_base = defaultdict(list)
    for position, unit in enumerate(units):
        if (label := unit & 0xFF) and not unit & IS_VALUE:
            labels_by_base[position ^ label].append(label)

    rules, stack = {}, [(0, b"")]
    while stack:
        position, path = stack.pop()
        unit = units[position]
        base = position ^ ((unit >> 10) << (8 if unit & IS_FAR else 0))
        if unit & HAS_VALUE:
            start = units[base] & ~IS_VALUE
            rules[path.decode()] = replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (base ^ label, path + bytes([label])) for label in labels_by_base[base]
        ]
    return rules
