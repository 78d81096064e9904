"""Score documents with a class-based n-gram language model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(word | class). The class transition
probabilities fit in a small array. The vocabulary grows with the corpus, so it stays in a
DataFrame and is joined to each token block's dictionary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, split

from nightrate.llm.batches import sum_arrays, slice_text_batches
from nightrate.llm.exchange import END, RARE
from nightrate.llm.storage import stored
from nightrate.llm.token_blocks import (
    BLOCK_BYTES,
    TokenBlock,
    to_binary_array,
    tokenize,
)
from nightrate.llm.word_classes import ClusteringConfig, cluster_words

MAX_CELLS = 1 << 22

_ENCODED_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_unknown bigint,
    log_counts double, log_smoothed_counts double, classes binary
"""


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram language model.

    Attributes:
        vocabulary: One row per training ``word``, with its count ``n`` and its ``word_class``.
        class_counts: Class n-gram counts, with one axis per n-gram position.
        n_words: Vocabulary size.
        n_singletons: Number of vocabulary words that occur exactly once.
    """

    vocabulary: DataFrame
    class_counts: np.ndarray
    n_words: int
    n_singletons: int

    @property
    def class_tokens(self) -> np.ndarray:
        """The number of training tokens in each class."""
        return self.class_counts.reshape(-1, len(self.class_counts)).sum(axis=0)

    @property
    def unseen_count(self) -> float:
        """The pseudo-count assigned to an out-of-vocabulary (OOV) word.

        OOV words belong to the rare class. Their total count is estimated from the singletons
        (Good-Turing), and the number of distinct OOV words is assumed to equal the vocabulary size.
        """
        return (self.n_singletons + 1) / (self.n_words + 1)

    def transitions(self) -> np.ndarray:
        """Return class transition probabilities, interpolated with lower-order estimates.

        The lower-order distribution acts as a prior worth ten observations per class, so rare
        contexts have little influence and no probability is zero.
        """
        n_classes = len(self.class_counts)
        order = self.class_counts.ndim
        prior_weight = 10 * n_classes
        probabilities = (self.class_tokens + 1) / (self.class_tokens.sum() + n_classes)
        for n_marginalized in reversed(range(order - 1)):
            counts = self.class_counts.sum(axis=tuple(range(n_marginalized)))
            context_counts = counts.sum(axis=-1, keepdims=True)
            probabilities = (counts + prior_weight * probabilities) / (
                context_counts + prior_weight
            )
        return probabilities

    def emission_totals(self) -> np.ndarray:
        """Return the per-class denominators that turn word counts into emission probabilities."""
        totals = self.class_tokens
        totals[RARE] += self.n_singletons + 1
        totals[END] = 1
        return np.maximum(totals, 1)


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    config: ClusteringConfig = ClusteringConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> tuple[ClassModel, DataFrame]:
    """Fit a model on the ``docs`` that are not ``held_out``, then score all of ``docs``.

    Returns the model and the scores described in ``score_documents``. Duplicate rows are each
    counted, and a null ``held_out`` is treated as false. If the training set is empty, every token
    is out of vocabulary and all classes are equally likely.
    """
    shape = (config.n_classes,) * order
    if order < 1 or math.prod(shape) > MAX_CELLS:
        raise ValueError(
            f"n_classes to the power of order must be from 3 to {MAX_CELLS}"
        )
    blocks = tokenize(docs, held_out, block_bytes)
    vocabulary = cluster_words(blocks, config)
    encoded = stored(_encode(blocks, vocabulary))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches, column="classes"):
            yield np.bincount(
                _ngram_indices(batch, shape), minlength=math.prod(shape)
            ).reshape(shape)

    class_counts = sum_arrays(
        encoded.filter("NOT held_out").select("classes"), count_ngrams, shape
    )
    vocab_stats = vocabulary.selectExpr("count(*)", "count_if(n = 1)").first()
    model = ClassModel(vocabulary, class_counts, *vocab_stats)
    return model, _score(encoded, model)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row of ``docs``, including duplicates, and return its ``doc_id`` and metrics.

    ``n_tokens`` is the word count plus one end token, and ``n_known`` is how many of those tokens
    were seen among the model's ``train_tokens``. ``score`` is the log10 probability of the whole
    text and ``perplexity`` is its per-token perplexity. ``base_score`` is a baseline from a unigram
    model with add-0.5 smoothing. A null or empty text has only the end token. Other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """
    return _score(_encode(tokenize(docs, lit(True)), model.vocabulary), model).drop(
        "held_out"
    )


def _encode(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each document as a byte string of ``classes``, with summed log word counts."""
    entries = posexplode(split("words", " ")).alias("slot", "word")
    known = blocks.select(col("block_no").alias("asked_by"), entries).join(
        vocabulary, "word"
    )
    vocab_by_block = known.drop("word").groupBy("asked_by")
    tokens_by_block = blocks.drop("words").groupBy("block_no")
    return tokens_by_block.cogroup(vocab_by_block).applyInArrow(
        _encode_block, _ENCODED_SCHEMA
    )


def _encode_block(row: pa.Table, known: pa.Table) -> pa.Table:
    block = TokenBlock.read(row, 0)
    slots = known["slot"].to_numpy()
    counts = np.zeros(block.slots.max() + 1)
    classes = np.full(len(counts), RARE, np.uint8)
    counts[slots], classes[slots] = (
        known["n"].to_numpy(),
        known["word_class"].to_numpy(),
    )
    classes[0] = END

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        per_token = np.append(0, values[1:])[block.slots]
        return np.add.reduceat(per_token, np.cumsum(block.lengths) - block.lengths)

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths.astype(np.int64),
            "n_unknown": sum_per_document(counts == 0),
            "log_counts": sum_per_document(np.log10(np.maximum(counts, 1))),
            "log_smoothed_counts": sum_per_document(np.log10(counts + 0.5)),
            "classes": to_binary_array(classes[block.slots], block.lengths),
        }
    )


def _ngram_indices(batch: pa.RecordBatch, shape: tuple[int, ...]) -> np.ndarray:
    """Return the flat index of the class n-gram ending at each token, left-padded with ``END``."""
    classes = np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint8)
    columns = [classes]
    is_padding = np.zeros(len(classes), bool)
    for lag in range(1, len(shape)):
        lagged = np.roll(classes, lag)
        is_padding |= lagged == END
        columns.insert(0, np.where(is_padding, END, lagged))
    return np.ravel_multi_index(columns, shape)


def _score(encoded: DataFrame, model: ClassModel) -> DataFrame:
    log_weights = np.log10(model.transitions() / model.emission_totals())

    def add_transition_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, column="classes"):
            lengths = batch["n_tokens"].to_numpy()
            per_token = log_weights.take(_ngram_indices(batch, log_weights.shape))
            sums = np.add.reduceat(per_token, np.cumsum(lengths) - lengths)
            yield batch.drop_columns("classes").append_column(
                "log_classes", pa.array(sums)
            )

    schema = _ENCODED_SCHEMA.replace("classes binary", "log_classes double")
    n_train = int(model.class_tokens.sum())
    n_end_tokens = int(model.class_tokens[END])
    n_distinct = model.n_words + (n_end_tokens > 0)
    n_tokens = col("n_tokens")
    n_unknown = col("n_unknown")
    base_score = col("log_smoothed_counts") + math.log10(n_end_tokens + 0.5)
    base_score -= n_tokens * math.log10(n_train + 0.5 * (n_distinct + 1))
    score = (
        col("log_classes")
        + col("log_counts")
        + n_unknown * math.log10(model.unseen_count)
    )
    return encoded.mapInArrow(add_transition_scores, schema).select(
        "doc_id",
        "held_out",
        n_tokens,
        (n_tokens - n_unknown - int(n_end_tokens == 0)).alias("n_known"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )
