from __future__ import annotations

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from nightrate.errors import DataQualityError
from nightrate.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_rows_equal
from tests.llm.builders import (
    add_conflicting_columns,
    make_documents_df,
    make_documents_from_texts,
)

# Synthetic languages.
SYLLABLES = {"aa": "ka lo mi na pu", "bb": "zer sch ung tz ei", "cc": "ко ли ма ну ры"}


def generate_text(language: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


LABELLED_DOCUMENTS = [
    (n, generate_text(lang, n), lang) for n, lang in enumerate(list(SYLLABLES) * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, None, "dd"),
        (91, "123 ...", "ee"),
        (92, generate_text("aa", 1), None),
    ]
    return fit_language_model(
        add_conflicting_columns(
            make_documents_df(spark, LABELLED_DOCUMENTS * 2 + invalid_rows)
        ),
        n_landmarks=15,
    )


def test_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    def compute_kernel(texts: list[str]) -> np.ndarray:
        training_ngrams = [extract_ngrams(text) for _, text, _ in LABELLED_DOCUMENTS]
        query_ngrams = map(extract_ngrams, texts)
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in training_ngrams]
                for a in query_ngrams
            ]
        )

    targets = np.array(
        [[lang == name for name in SYLLABLES] for *_, lang in LABELLED_DOCUMENTS]
    )
    gram_matrix = compute_kernel([text for _, text, _ in LABELLED_DOCUMENTS])
    dual_coefs = np.linalg.solve(gram_matrix + 0.5 * np.eye(len(gram_matrix)), targets)
    mixed_texts = [
        f"{generate_text('aa', 77, n)} {generate_text('bb', 78, 9 - n)}"
        for n in (1, 3, 8)
    ]
    outputs = (compute_kernel(mixed_texts) @ dual_coefs).clip(min=0)

    hasher = NgramHasher(max_n=3, bits=20)
    exact_model = fit_language_model(
        make_documents_df(spark, LABELLED_DOCUMENTS), ridge=0.5, spectrum=hasher
    )
    languages, scores = zip(*exact_model.predict(mixed_texts))
    assert list(languages) == [
        list(SYLLABLES)[best_index] for best_index in outputs.argmax(axis=1)
    ]
    assert scores == pytest.approx(outputs.max(axis=1) / outputs.sum(axis=1), abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    mostly_cc_text = (
        generate_text("aa", 1, 2_000) + " " + generate_text("cc", 2, 60_000)
    )
    single_word_text = "0 " * 5_000 + generate_text("bb", 3, 1).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ 😀!"),
        (4, mostly_cc_text),
        *[(None, single_word_text, "cc")] * 2,
    ]
    result_df = identify_languages(
        add_conflicting_columns(make_documents_df(spark, rows)),
        model,
        ["doc_id", "score"],
    )
    assert result_df.columns == ["doc_id", "lang_pred", "score"]
    expected = [(n, "und", 0.0) for n in (1, 2, 3)] + [
        (4, "cc", 1.0),
        *[(None, "bb", 1.0)] * 2,
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "lang_pred", "round(score)"), expected
    )


def test_unseen_scripts_score_low(model):
    unseen_texts = [
        "这是一种模型从未见过的语言。",
        "هذه لغة أخرى تماما",
        "Αυτή είναι μια άλλη γλώσσα.",
    ]
    assert max(score for _, score in model.predict(unseen_texts)) < 0.2

    known_text = generate_text("aa", 5, 3_000)
    [(language, score)] = model.predict([known_text + "语" * len(known_text)])
    assert (language, score) == ("aa", pytest.approx(0.5, abs=0.1))


def test_sampling_does_not_depend_on_ids_duplicates_or_partitioning(spark):
    duplicated_rows = [
        (-n, text, lang) for n, text, lang in LABELLED_DOCUMENTS[::-1] * 2
    ]
    first_model, second_model = (
        fit_language_model(docs_df, docs_per_language=5)
        for docs_df in (
            make_documents_df(spark, LABELLED_DOCUMENTS),
            make_documents_df(spark, duplicated_rows).repartition(5),
        )
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_model = fit_language_model(make_documents_from_texts(spark, []))
    assert_rows_equal(
        identify_languages(make_documents_from_texts(spark, ["kalo"]), empty_model),
        [(0, "und", 0.0)],
    )
    assert (
        identify_languages(make_documents_from_texts(spark, []), empty_model).count()
        == 0
    )


def test_ties_are_broken_alphabetically(model):
    tied_model = replace(model, weights=np.ones_like(model.weights), scale=1.0)
    assert tied_model.predict(["either"]) == [("aa", pytest.approx(1 / 3))]


def test_max_languages_is_enforced_when_set(cramped_spark):
    labelled_df = make_documents_df(cramped_spark, LABELLED_DOCUMENTS)
    assert (
        len(fit_language_model(labelled_df, n_landmarks=15, max_languages=3).languages)
        == 3
    )
    with pytest.raises(DataQualityError, match="over 2 values"):
        fit_language_model(labelled_df, max_languages=2)
