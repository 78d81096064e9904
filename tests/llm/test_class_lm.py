from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from nightrate.llm.class_lm import fit_and_score, score_documents
from nightrate.llm.exchange import (
    END,
    N_FIXED_CLASSES,
    RARE,
    NeighbourCounts,
    class_bigrams,
    exchange_classes,
    find_best_classes,
)
from nightrate.llm.token_blocks import tokenize
from nightrate.llm.word_classes import ClusteringConfig, cluster_words
from tests.compare import assert_rows_equal
from tests.llm.builders import (
    add_conflicting_columns,
    make_documents_df,
    make_documents_from_texts,
    split_words,
)

WORD_CLASSES = ("det", "adj", "noun", "verb")


def generate_sentences(seed: int, count: int) -> str:
    """Generate synthetic text that cycles through four word classes in a fixed order."""
    rng = random.Random(seed)
    return " ".join(
        f"{word_class}{int(rng.random() ** 2 * 12)}"
        for word_class in WORD_CLASSES * count
    )


def compute_baseline_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    token_freqs = [
        [counts[token] for token in [*split_words(text), None]] for text in texts
    ]
    log_probs = [
        sum(math.log10((n + 0.5) / total) for n in freqs) for freqs in token_freqs
    ]
    return [
        (len(freqs), sum(map(bool, freqs)), counts.total(), log_prob)
        for freqs, log_prob in zip(token_freqs, log_probs)
    ]


TRAINING_TEXTS = [
    *(generate_sentences(n, 8) for n in range(150)),
    None,
    "",
    "\vEND  Énd once ",
    "twice",
    "twice",
]
HELD_OUT_TEXTS = [generate_sentences(-1, 30_000), "unseen DET0 words", " ", None]


@pytest.fixture(scope="module")
def fitted(spark):
    session = spark.newSession()
    # Use small batches and blocks so that a word's rows span their boundaries.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(None, text) for text in TRAINING_TEXTS] + list(enumerate(HELD_OUT_TEXTS))
    config = ClusteringConfig(n_classes=6, core_words=20, shard_tokens=40_000)
    docs_df = add_conflicting_columns(make_documents_df(session, rows))
    return fit_and_score(docs_df, col("doc_id") >= 0, 3, config, block_bytes=900)


def compute_log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    counts = class_bigrams(bigrams, classes, 5)
    cells, column_sums, row_sums = (
        n[n > 0] for n in (counts, counts.sum(0), counts.sum(1))
    )
    return (
        cells @ np.log(cells)
        - column_sums @ np.log(column_sums)
        - row_sums @ np.log(row_sums)
    )


def test_exchange_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(2, (14, 14)).astype(float) ** 2
    classes = exchange_classes(bigrams, 5, max_sweeps=50)
    for word in range(N_FIXED_CLASSES, 14):
        for new_class in range(N_FIXED_CLASSES, 5):
            candidate = np.where(np.arange(14) == word, new_class, classes)
            assert (
                compute_log_likelihood(bigrams, candidate)
                <= compute_log_likelihood(bigrams, classes) + 1e-9
            )


def test_batch_exchange_selects_best_single_move_per_word():
    rng, vocab_size = np.random.default_rng(1), 90
    token_ids = (rng.random(3000) ** 2 * vocab_size).astype(int)
    token_ids = token_ids[token_ids != np.roll(token_ids, 1)]
    bigrams = np.zeros((vocab_size, vocab_size))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    classes = np.append(
        [END, RARE], rng.integers(N_FIXED_CLASSES, 5, vocab_size - N_FIXED_CLASSES)
    )

    context_counts = np.hstack(
        [bigrams.T @ np.eye(5)[classes], bigrams @ np.eye(5)[classes]]
    )[N_FIXED_CLASSES:]
    neighbours = NeighbourCounts(
        *context_counts.nonzero(), context_counts[context_counts > 0]
    )
    counts = neighbours.class_bigrams(classes[N_FIXED_CLASSES:], 5)
    best_classes = find_best_classes(counts, neighbours, classes[N_FIXED_CLASSES:])
    for word, best_class in enumerate(best_classes, N_FIXED_CLASSES):
        candidates = [
            np.where(np.arange(vocab_size) == word, new_class, classes)
            for new_class in range(N_FIXED_CLASSES, 5)
        ]
        assert best_class == N_FIXED_CLASSES + np.argmax(
            [compute_log_likelihood(bigrams, candidate) for candidate in candidates]
        )


def test_clusters_core_and_non_core_words_by_class(fitted):
    vocabulary = fitted[0].vocabulary.collect()
    counts = Counter(word for text in TRAINING_TEXTS for word in split_words(text))
    assert_rows_equal([row[:2] for row in vocabulary], counts.items())
    classes = [
        {row.word_class for row in vocabulary if row.word.startswith(prefix)}
        for prefix in WORD_CLASSES
    ]
    assert sorted(map(list, classes)) == [[2], [3], [4], [5]]


def test_classes_do_not_depend_on_blocks_or_shards(spark, fitted):
    blocks = tokenize(
        make_documents_from_texts(spark, TRAINING_TEXTS).coalesce(1), lit(False)
    )
    result_df = cluster_words(blocks, ClusteringConfig(n_classes=6, core_words=20))
    assert_rows_equal(result_df, fitted[0].vocabulary.collect())


def test_sweeps_propagate_classes_to_long_words_without_core_neighbours(spark):
    def join_padded_words(*words: str) -> str:
        return " ".join(word + "_" * 80 for word in words)

    # Neither adj1 nor verb1 is adjacent to a core word, so the first sweep cannot distinguish them.
    common_text = join_padded_words(*WORD_CLASSES * 30)
    uncommon_text = join_padded_words(*("det1", "adj", "noun1", "verb") * 10)
    texts = [
        common_text,
        f"{join_padded_words('det1', 'adj1', 'noun1', 'verb1')} {uncommon_text}",
    ] * 6
    blocks = tokenize(make_documents_from_texts(spark, texts), lit(False))
    config = ClusteringConfig(
        n_classes=6, core_words=4, min_gain=1e-6, shard_tokens=400
    )
    vocabulary = cluster_words(blocks, config).collect()
    classes = [
        {row.word_class for row in vocabulary if row.word.startswith(prefix)}
        for prefix in WORD_CLASSES
    ]
    assert sorted(map(list, classes)) == [[2], [3], [4], [5]]


def test_shards_with_only_rare_words_preserve_counts(spark):
    texts = ["often " * 5, "a b c d e f g h a"]
    blocks = tokenize(make_documents_from_texts(spark, texts), lit(False))
    result_df = cluster_words(blocks, ClusteringConfig(n_classes=3, shard_tokens=4))
    counts = Counter(" ".join(texts).split())
    assert_rows_equal(
        result_df,
        [(word, n, N_FIXED_CLASSES if n == 5 else RARE) for word, n in counts.items()],
    )


def test_scores_match_reference_implementation(fitted):
    model, scored_df = fitted
    vocabulary = {
        row.word: (row.n, row.word_class) for row in model.vocabulary.collect()
    }
    transitions = model.transitions()
    totals = model.emission_totals()
    assert np.allclose(transitions.sum(axis=-1), 1)

    def get_counts_and_trigrams(text: str | None) -> list[tuple]:
        tokens = [
            vocabulary.get(word, (model.unseen_count, RARE))
            for word in split_words(text)
        ]
        counts, classes = zip(*tokens, (1, END))
        return list(zip(counts, zip((END, END, *classes), (END, *classes), classes)))

    trigram_counts = Counter(
        trigram
        for text in TRAINING_TEXTS
        for _, trigram in get_counts_and_trigrams(text)
    )
    assert {
        trigram: n for trigram, n in np.ndenumerate(model.class_counts) if n
    } == trigram_counts

    texts = TRAINING_TEXTS + HELD_OUT_TEXTS
    expected = []
    for i, (text, baseline) in enumerate(
        zip(texts, compute_baseline_scores(texts, TRAINING_TEXTS))
    ):
        score = sum(
            math.log10(transitions[trigram] * n / totals[trigram[-1]])
            for n, trigram in get_counts_and_trigrams(text)
        )
        expected.append(
            (i >= len(TRAINING_TEXTS), *baseline, score, 10 ** (-score / baseline[0]))
        )
    assert_rows_equal(scored_df.drop("doc_id"), expected)


def test_reordered_and_unknown_words_increase_perplexity(fitted):
    text = generate_sentences(-2, 20)
    # The last two texts are deliberately corrupted.
    texts = [text, " ".join(sorted(text.split())), text.replace(" ", "x ")]
    docs_df = make_documents_from_texts(fitted[1].sparkSession, texts)
    clean_perplexity, *corrupted_perplexities = (
        row.perplexity for row in sorted(score_documents(docs_df, fitted[0]).collect())
    )
    assert clean_perplexity < 13 and min(corrupted_perplexities) > 100


def test_handles_empty_training_set(spark):
    _, scored_df = fit_and_score(make_documents_from_texts(spark, ["a b"]), lit(True))
    assert_rows_equal(scored_df, [(0, True, 3, 0, 0, 0.0, -3 * math.log10(64), 64.0)])
    assert (
        fit_and_score(make_documents_from_texts(spark, []), lit(False))[1].count() == 0
    )
