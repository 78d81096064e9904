"""Exchange clustering of words into classes (Brown et al., 1992; Martin et al., 1998).

The objective is the likelihood of the training text under a class bigram model. The algorithm
removes each word from its class and reassigns it to the class with the largest likelihood gain.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Two classes are fixed: one for the end-of-text token and one for unclustered words.
END, RARE = 0, 1
N_FIXED_CLASSES = 2

WORDS_PER_BATCH = 64


class NeighbourCounts(NamedTuple):
    """Sparse co-occurrence counts ``n`` of ``words`` and neighbour ``kinds``, sorted by word.

    A kind encodes a left neighbour as its class, and a right neighbour as ``n_classes`` plus its
    class.
    """

    words: np.ndarray
    kinds: np.ndarray
    n: np.ndarray

    def class_bigrams(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Return these words' partial class bigram counts, excluding pairs of fixed classes."""
        flat_indices = self.kinds * n_classes + classes[self.words]
        flat_counts = np.bincount(flat_indices, self.n, 2 * n_classes**2)
        incoming, outgoing = flat_counts.reshape(2, n_classes, n_classes)
        incoming[:, :N_FIXED_CLASSES] = outgoing.T[:, :N_FIXED_CLASSES]
        incoming[:N_FIXED_CLASSES, :N_FIXED_CLASSES] = 0
        return incoming


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each symbol of a square bigram count matrix.

    The first two symbols are ``END`` and ``RARE``; the rest are words in descending frequency.
    Words are initialized round-robin, then reassigned until convergence or ``max_sweeps``.
    """
    words = np.arange(N_FIXED_CLASSES, len(bigrams))
    classes = np.concatenate(
        [[END, RARE], N_FIXED_CLASSES + words % (n_classes - N_FIXED_CLASSES)]
    )
    counts = class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in words:
            old_class = classes[word]
            self_count = bigrams[word, word]
            right_counts = np.bincount(classes, bigrams[word], n_classes)
            left_counts = np.bincount(classes, bigrams[:, word], n_classes)
            right_counts[old_class] -= self_count
            left_counts[old_class] -= self_count
            _add(counts, old_class, -right_counts, -left_counts, -self_count)
            classes[word] = (
                N_FIXED_CLASSES
                + _likelihood_gains(counts, right_counts, left_counts, self_count)[
                    N_FIXED_CLASSES:
                ].argmax()
            )
            _add(counts, classes[word], right_counts, left_counts, self_count)
        if (classes == previous_classes).all():
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate symbol bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the log likelihood from class bigram counts."""
    joint_term, row_term, column_term = (
        _n_log_n(n).sum() for n in (counts, counts.sum(1), counts.sum(0))
    )
    return float(joint_term - row_term - column_term)


def find_best_classes(
    counts: np.ndarray, neighbours: NeighbourCounts, classes: np.ndarray
) -> np.ndarray:
    """Return the best class for each word, holding all other assignments fixed.

    ``counts`` holds the global class bigram counts, and ``classes`` the current classes of the
    words in ``neighbours``. Words are evaluated independently, so the vocabulary can be partitioned
    arbitrarily. Ties go to the lowest class index.
    """
    offsets = np.searchsorted(neighbours.words, np.arange(len(classes) + 1))
    best_classes = classes.copy()
    for start in range(0, len(classes), WORDS_PER_BATCH):
        stop = min(start + WORDS_PER_BATCH, len(classes))
        words, kinds, n = (
            column[offsets[start] : offsets[stop]] for column in neighbours
        )
        gains = _sparse_gains(
            counts, NeighbourCounts(words - start, kinds, n), classes[start:stop]
        )
        best_classes[start:stop] = N_FIXED_CLASSES + gains[:, N_FIXED_CLASSES:].argmax(
            axis=1
        )
    return best_classes


def _sparse_gains(
    counts: np.ndarray, neighbours: NeighbourCounts, classes: np.ndarray
) -> np.ndarray:
    """Compute a sparse, batched ``_likelihood_gains`` for words still included in ``counts``."""
    words, kinds, n = neighbours
    sides, neighbour_classes = np.divmod(kinds, len(counts))
    context_counts = np.zeros((2, len(classes), len(counts)))
    context_counts[sides, words, neighbour_classes] = n
    (left_counts, right_counts), one_hot = context_counts, np.eye(len(counts))[classes]

    # Subtract each word's counts from both the row and the column of its current class.
    cell_counts = np.vstack([counts, counts.T])[kinds]
    is_same_class = neighbour_classes == classes[words]
    cell_counts[np.arange(len(n)), classes[words]] -= n
    cell_counts[is_same_class] -= context_counts[
        1 - sides[is_same_class], words[is_same_class]
    ]
    gains = np.add.reduceat(
        _n_log_n_delta(cell_counts, n[:, None]),
        np.flatnonzero(np.diff(words, prepend=-1)),
    )

    diagonal = counts.diagonal() - one_hot * (left_counts + right_counts)
    correction = (
        _n_log_n_delta(diagonal, left_counts + right_counts)
        - _n_log_n_delta(diagonal, left_counts)
        - _n_log_n_delta(diagonal, right_counts)
    )
    totals = right_counts.sum(axis=1, keepdims=True)
    return (
        gains
        + correction
        - 2 * _n_log_n_delta(counts.sum(axis=0) - one_hot * totals, totals)
    )


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _add(
    counts: np.ndarray,
    class_id: int,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
) -> None:
    counts[class_id] += right_counts
    counts[:, class_id] += left_counts
    counts[class_id, class_id] += self_count


def _likelihood_gains(
    counts: np.ndarray,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Compute the per-class log likelihood gain from adding a word excluded from ``counts``."""
    baseline = _n_log_n(counts)
    diagonal = counts.diagonal()
    row_gains = (_n_log_n(counts + right_counts) - baseline).sum(axis=1)
    column_gains = (_n_log_n(counts + left_counts[:, None]) - baseline).sum(axis=0)
    # A class's diagonal cell is in both its row and its column, and gets all three counts at once.
    correction = _n_log_n(
        diagonal + right_counts + left_counts + self_count
    ) + _n_log_n(diagonal)
    correction -= _n_log_n(diagonal + right_counts) + _n_log_n(diagonal + left_counts)
    gains = row_gains + column_gains + correction
    for totals, increment in (
        (counts.sum(axis=1), right_counts),
        (counts.sum(axis=0), left_counts),
    ):
        gains -= _n_log_n(totals + increment.sum() + self_count) - _n_log_n(totals)
    return gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
