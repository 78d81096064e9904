"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended presence spectrum: the number of character n-grams, of all lengths up
to a limit, that two texts share, normalized so that self-similarity is 1. A few hundred landmark
texts approximate the full training set (the Nyström method), and a one-vs-rest regression is
fitted for each language.

Presence features ignore n-gram frequency, so one foreign paragraph would carry as much weight as
a whole book. Texts are therefore classified per window, using a length-weighted vote. Windows
that resemble no training text are heavily down-weighted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    regexp_substr,
    row_number,
    xxhash64,
)

from nightrate.errors import DataQualityError
from nightrate.llm.batches import map_texts, sum_arrays, slice_text_batches
from nightrate.llm.storage import stored
from nightrate.operators.joins import SizedFrame

UNDETERMINED = "und"
TEXTS_PER_STRIPE = 16
BATCH_CELLS = 1 << 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Regression outputs sum to about 1 for a known language and to much less for an unseen script.
# A window's vote gets full weight once the sum reaches this threshold.
FAMILIARITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of 1 to ``max_n`` characters in each ``window`` to ``bits`` bits."""

    max_n: int = 4
    bits: int = 16
    window: int = 2048

    def windows(self, text: str) -> Iterator[str]:
        """Split ``text`` into evenly sized windows, skipping those without letters."""
        n_windows = -(-len(text) // self.window)
        for i in range(n_windows):
            window = text[len(text) * i // n_windows : len(text) * (i + 1) // n_windows]
            if any(map(str.isalpha, window)):
                yield window

    def presence(self, windows: Sequence[str], dtype: type = np.float32) -> np.ndarray:
        """Return a binary, case-insensitive n-gram presence matrix with one row per window."""
        features = np.zeros((len(windows), 1 << self.bits), dtype)
        for row, window in zip(features, windows):
            code_points = np.frombuffer(
                f" {window.lower()} ".encode("utf-32-le"), np.uint32
            )
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for n in range(self.max_n):
                hashes = (hashes[:-1] ^ code_points[n:]) * _HASH_MULTIPLIER
                row[(hashes >> (32 - self.bits)).astype(np.intp)] = 1
        return features

    def batches(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, Sequence[str]]]:
        """Yield the windows of ``texts`` in batches of ``(text_indices, windows)``."""
        indexed_windows = (
            (i, window) for i, text in enumerate(texts) for window in self.windows(text)
        )
        while batch := list(islice(indexed_windows, max(1, BATCH_CELLS >> self.bits))):
            text_indices, windows = zip(*batch)
            yield np.array(text_indices), windows


@dataclass(frozen=True)
class LanguageModel:
    """Fitted regressions, with landmark coefficients expanded to a weight per n-gram and language.

    ``weights`` holds the fitted weights multiplied by ``scale`` and rounded to integers.
    """

    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray
    scale: float = 1.0

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's predicted language and its share of the maximum possible vote."""
        vote_totals = np.zeros((len(texts), len(self.languages)))
        total_lengths = np.zeros(len(texts))
        # Append a column of ones so the same matrix product also counts each window's n-grams.
        weights = np.pad(self.weights, [(0, 0), (0, 1)], constant_values=1)
        for text_indices, windows in self.spectrum.batches(
            texts if self.languages else ()
        ):
            products = (self.spectrum.presence(windows) @ weights).astype(float)
            scores = products[:, :-1].clip(min=0) / (
                self.scale * np.sqrt(products[:, -1:])
            )
            vote_shares = scores / scores.sum(axis=1, keepdims=True).clip(
                min=FAMILIARITY_THRESHOLD
            )
            lengths = np.array([len(window) for window in windows])
            np.add.at(vote_totals, text_indices, vote_shares * lengths[:, None])
            np.add.at(total_lengths, text_indices, lengths)
        return [
            (
                (self.languages[votes.argmax()], votes.max() / length)
                if length
                else (UNDETERMINED, 0.0)
            )
            for votes, length in zip(vote_totals, total_lengths)
        ]


def fit_language_model(
    labelled: DataFrame,
    docs_per_language: int = 2000,
    n_landmarks: int = 384,
    ridge: float = 0.01,
    spectrum: NgramHasher = NgramHasher(),
    max_languages: int | None = None,
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using up to ``docs_per_language`` distinct texts per language.

    Sampling is by text hash, so it does not depend on partitioning or ids. Rows without a label or
    without letters are ignored; if no rows remain, the model has no languages. Tasks aggregate
    the normal equations, so only the landmarks and one small matrix are collected.

    Model size grows with the number of labels. Set ``max_languages`` to raise ``DataQualityError``
    above that count, as a guard against a column that does not contain language codes.
    """
    sample = _sample_training_texts(labelled, docs_per_language)
    first_window = regexp_substr(
        "text", lit(rf"(?s)\p{{L}}.{{0,{spectrum.window - 1}}}")
    )
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if max_languages is not None and len(languages) > max_languages:
        raise DataQualityError(
            f"lang has over {max_languages} values; are they language codes?"
        )
    landmark_rows = sample.select("rank", "lang", first_window.alias("text")).orderBy(
        "rank", "lang"
    )
    landmark_rows = landmark_rows.limit(max(n_landmarks, 4 * len(languages))).collect()
    landmarks = _bitsets(spectrum, [row.text for row in landmark_rows])
    if not languages:
        return LanguageModel(
            spectrum, (), np.zeros((1 << spectrum.bits, 0), np.float32)
        )

    equations = _normal_equations(sample, spectrum, landmarks, languages)
    gram, moments = np.hsplit(equations, [len(landmarks)])
    dual_coefs = np.linalg.lstsq(
        gram + ridge * _kernel(landmarks, landmarks), moments, rcond=1e-12
    )[0]

    weights = np.zeros((1 << spectrum.bits, len(languages)))
    for landmark, dual_coef in zip(landmarks, dual_coefs):
        ngram_indices = np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))
        weights[ngram_indices] += dual_coef / np.sqrt(len(ngram_indices))
    # Quantize the weights to integers whose sums are exact in float32, so that a text's score
    # does not depend on which batch it is in.
    scale = (1 << 23) / np.abs(weights).sum(axis=0).max()
    return LanguageModel(
        spectrum, languages, np.rint(weights * scale).astype(np.float32), scale
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and ``score`` for every row, including duplicates.

    Prediction uses only ``text``, without truncation, and needs no shuffle. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model has no languages. Texts
    in an unseen script get the nearest language and a low score. Ties go to the language that
    sorts first. Output columns overwrite ``keep`` columns of the same name.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double", keep)


def _sample_training_texts(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` texts per language, as ``lang``, ``text`` and ``rank`` by hash."""
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.select(
        "lang", "text", xxhash64("lang", "text").alias("key")
    )

    # Sample equally from salted buckets so that a dominant language is not sent to a single task.
    n_buckets = -(-limit // TEXTS_PER_STRIPE)
    salt = pmod("key", lit(n_buckets))
    keys = valid_docs.select("lang", "key").distinct()
    for partition_cols, max_rank in (
        (["lang", salt], TEXTS_PER_STRIPE),
        (["lang"], limit),
    ):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy("key"))
        keys = keys.withColumn("rank", rank).filter(col("rank") <= max_rank)
    keys = stored(keys.select("key", "rank"))
    n_keys = keys.count()
    if SizedFrame(keys, n_keys, 24 * n_keys).fits_broadcast:
        keys = broadcast(keys)
    return stored(valid_docs.join(keys, "key").drop("key").distinct())


def _normal_equations(
    sample: DataFrame,
    spectrum: NgramHasher,
    landmarks: np.ndarray,
    languages: Sequence[str],
) -> np.ndarray:
    """Return ``[K'K | K'Y]``, where ``K`` is the kernel matrix between windows and landmarks."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            targets = np.array(batch["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            for text_indices, windows in spectrum.batches(batch["text"].to_pylist()):
                kernel = _kernel(_bitsets(spectrum, windows), landmarks)
                yield kernel.T @ np.hstack([kernel, targets[text_indices]])

    return sum_arrays(
        sample, compute_partial_sums, (len(landmarks), len(landmarks) + len(languages))
    )


def _bitsets(spectrum: NgramHasher, windows: Sequence[str]) -> np.ndarray:
    return np.packbits(spectrum.presence(windows, bool), axis=1).view(np.uint64)


def _kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the kernel, rounded to multiples of 2^-16 for order-independent sums of products."""
    intersections = np.array(
        [np.bitwise_count(row & right).sum(axis=1) for row in left]
    )
    sizes = [np.bitwise_count(bitsets).sum(axis=1) for bitsets in (left, right)]
    return np.rint(intersections / np.sqrt(np.outer(*sizes)) * 2**16) / 2**16
