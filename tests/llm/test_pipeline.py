from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from nightrate.llm.secret_scan import SecretScanner
from nightrate.llm.storage import stored
from nightrate.llm.tokenization import PieceCodec, decode_tokens
from tests.builders import read_input_records
from tests.compare import assert_rows_equal
from tests.faults import interrupt_after_next_write
from tests.llm.builders import (
    add_conflicting_columns,
    make_documents_df,
    make_documents_from_texts,
    make_text,
)


def test_each_stage_processes_previous_stage_output(spark):
    # The password is a dummy test value.
    text_with_secret = f"{make_text('leak', 30)} password=hunter2222"
    rows = [(n, make_text(n, 100), "aa", "big") for n in range(4)]
    rows += [
        rows[0],
        (4, f"{make_text(1, 100)} more", None, "big"),
        (5, None),
        (6, "12 !", "aa"),
    ]
    rows += [(None, text_with_secret, None, None)]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = stored(stage(spark, docs_df, ""))
        assert docs_df.columns == input_columns or name == "sentencepiece"
        results[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["language_id"] == Counter([0, 0, 1, 2, 3, 4, None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["secret_scan"]
        == Counter([0, 1, 2, 3, None])
    )
    [redacted_row] = [row for row in results["secret_scan"] if row.doc_id is None]
    assert redacted_row.text == text_with_secret.replace("hunter2222", "[SECRET]")
    assert redacted_row.n_chars == len(redacted_row.text)
    assert (id_counts["source_mix"][None], id_counts["source_mix"].total()) == (3, 6)

    decoded_df = docs_df.select(
        "doc_id", decode_tokens("token_ids", PieceCodec.load(spark))
    )
    assert_rows_equal(decoded_df, [row[:2] for row in results["source_mix"]])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_long_texts_without_truncation(spark, name, stage):
    # The password is a dummy test value.
    long_text = f"{make_text('long', 60_000)} password=hunter2222"
    result_df = stage(
        spark,
        make_documents_df(spark, [(1, long_text, "aa", "web"), (2, "", "aa", "web")]),
        "",
    )
    if name == "sentencepiece":
        result_df = result_df.withColumn(
            "text", decode_tokens("token_ids", PieceCodec.load(spark))
        )
    expected = [
        (
            1,
            (
                long_text.replace("hunter2222", "[SECRET]")
                if name == "secret_scan"
                else long_text
            ),
        )
    ]
    expected += [] if name in ("language_id", "source_mix") else [(2, "")]
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_language_filter_drops_text_in_unseen_script(spark):
    rows = [(n, make_text(n, 100), "aa") for n in range(4)]
    docs_df = make_documents_df(
        spark, [*rows, (4, make_text(4, 100)), (5, "这是一种模型从未见过的语言。")]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert_rows_equal(filtered_df.select("doc_id"), [(n,) for n in range(5)])


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_documents_from_texts(spark, ["a", "1", None]), ""
    )
    assert_rows_equal(filtered_df.select("text"), [("a",)])


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_from_texts(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_resumed_run_returns_complete_texts_without_duplicates_or_secrets(
    spark, tiny_data, tmp_path
):
    with interrupt_after_next_write(), pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_data, str(tmp_path))
    with mock.patch.object(
        corpus_pipeline, "fit_language_model", side_effect=AssertionError
    ):
        result_df = corpus_pipeline.run(spark, tiny_data, str(tmp_path))

    original_texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_records(tiny_data, "documents")
    }
    assert result_df.filter("NOT parity").isEmpty()
    decoded_texts = dict(
        result_df.select(
            "doc_id", decode_tokens("token_ids", PieceCodec.load(spark))
        ).collect()
    )
    assert (
        len(set(decoded_texts.values())) == len(decoded_texts) > len(original_texts) / 2
    )
    for doc_id, text in decoded_texts.items():
        assert not SecretScanner().scan(text)
        assert text == original_texts[doc_id] or SecretScanner().scan(
            original_texts[doc_id]
        )
