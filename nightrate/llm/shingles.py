"""Words and runs of words as 64-bit hashes, inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, with A to Z lower-cased. Only ASCII white space separates words."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Fixed random odd numbers. Multiplying by one, with overflow, permutes the 64-bit hashes."""
    numbers = (xxh3_64_intdigest(f"{seed}:{i}".encode()) | 1 for i in range(count))
    return np.fromiter(numbers, np.uint64, count).view(np.int64)


class Shingler:
    """Hashes runs of ``n_words`` words."""

    def __init__(self, n_words: int):
        self._weights = odd_multipliers(n_words)

    def runs(self, words: np.ndarray) -> np.ndarray:
        """The hash of the run that starts at each word, as far as a whole run fits."""
        if len(words) < len(self._weights):
            return words[:0]
        return np.correlate(words, self._weights)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """The distinct runs, sorted. Too few words for one run are a single shingle."""
        if not len(words):
            return words
        ordered = np.sort(np.correlate(words, self._weights[: len(words)]))
        return ordered[np.append(True, ordered[1:] != ordered[:-1])]
