"""All conversations in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col

from nightrate.llm import chat_layouts
from nightrate.llm.chat_digests import compute_output_digests
from nightrate.llm.chat_layouts import (
    LAST_PART,
    LAYOUTS,
    SingleTurn,
    normalize_turns,
    collect_turns,
    count_record_schemas,
)
from nightrate.llm.chat_template import ChatTemplate, format_turns
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.builders import assert_no_python_udfs, add_conflicting_columns

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
GREETING_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def make_text_parts(*texts: str) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def make_messages(question, answer) -> list[dict]:
    return [
        {"content": question, "role": "user"},
        {"role": "assistant", "content": answer},
    ]


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return add_conflicting_columns(
        make_df(spark, "n int, record string", enumerate(texts))
    )


def test_all_layouts_normalize_to_same_turns(spark):
    speaker_turns = [
        {"from": "human", "value": "Hi"},
        {"from": "gpt", "value": "Hello", "weight": 1},
    ]
    samples = {
        "messages": {
            "id": 4,
            "meta": {"tags": ["a"]},
            "messages": make_messages("Hi", "Hello"),
        },
        "message_parts": {
            "messages": make_messages(
                make_text_parts("Hi"), make_text_parts("Hel", "lo")
            )
        },
        "mixed_messages": {
            "messages": make_messages(make_text_parts("H", "i"), "Hello")
        },
        "speakers": {"conversations": speaker_turns},
        "instruction_output": {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_response": {
            "response": "Hello",
            "instruction": "Hi",
            "context": None,
        },
        "prompt_completion": {"prompt": "Hi", "completion": "Hello", "system": ""},
    }
    assert set(samples) == set(LAYOUTS)
    result_df = normalize_turns(records(spark, samples.values()))
    assert_no_python_udfs(format_turns(result_df))
    expected = [(n, name, GREETING_TURNS) for n, name in enumerate(samples)]
    assert_rows_equal(result_df.select("n", "layout", "turns"), expected)


def test_handles_optional_fields_nulls_and_unknown_records(spark):
    full_record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1+1",
        "output": 2,
    }
    edge_cases = [
        full_record,
        {"messages": [{"role": None, "content": None}]},
        {"prompt": "Hi"},
        '{"pro',
        None,
    ]
    assert_rows_equal(
        normalize_turns(records(spark, edge_cases)).select("n", "turns"),
        [
            (0, [("system", "Be brief"), ("user", "Add\n\n1+1"), ("assistant", "2")]),
            (1, [("", "")]),
            *((n, None) for n in (2, 3, 4)),
        ],
    )


def test_parses_records_with_extra_known_fields_or_duplicate_keys(spark):
    edge_cases = [
        {"prompt": "Other", "messages": make_messages("Hi", "Hello")},
        {"prompt": "Other", "instruction": "Hi", "output": "Hello"},
        {
            "prompt": "Other",
            "completion": "Other",
            "messages": make_messages(make_text_parts("Hi"), "Hello"),
        },
        '{"prompt": "Other", "completion": "Hello", "prompt": "Hi"}',
    ]
    layouts = ["messages", "instruction_output", "mixed_messages", "prompt_completion"]
    result_df = normalize_turns(records(spark.newSession(), edge_cases)).select(
        "n", "layout", "turns"
    )
    assert_rows_equal(
        result_df, [(n, layout, GREETING_TURNS) for n, layout in enumerate(layouts)]
    )


def test_turn_exceeding_json_parser_limit_is_preserved_or_raises(spark, monkeypatch):
    answer = "abc" * 7_000_000
    record_expr = "named_struct('prompt', 'Hi', 'completion', IF(id = 0, 'Ok', repeat('abc', 7000000)))"
    parts_df = spark.range(2).selectExpr(
        "1 AS conv_id", "id AS part", f"{record_expr} AS record"
    )
    transcript = "".join(f"user\nHi\nassistant\n{text}\n" for text in ("Ok", answer))
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, f"Ok{answer}")
    ]
    result_df = compute_output_digests(format_turns(normalize_turns(parts_df))).drop(
        "formatted_chars"
    )
    assert_rows_equal(result_df, [(1, 4, digests[0], 2 + len(answer), digests[1])])

    monkeypatch.setattr(chat_layouts, "LONGEST_JSON_STRING", 5)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        normalize_turns(records(spark, ['{"prompt": "too long to parse'])).collect()


def test_digests_raise_on_unparseable_part(spark):
    unparseable_df = records(spark, [{"prompt": "Hi"}]).selectExpr(
        "7 AS conv_id", "n AS part", "record"
    )
    with pytest.raises(Exception, match="Part 0 of conversation 7"):
        compute_output_digests(format_turns(normalize_turns(unparseable_df))).collect()


def test_discovered_schema_can_be_declared_as_custom_layout(spark):
    question = {"q": {"body": "Hi"}}
    answer = {"a": [{"t": "Hello"}]}
    nested_records = [question | answer, answer | question]
    schema_counts_df = count_record_schemas(
        records(spark, [*nested_records, None])
    ).drop("fingerprint")
    assert_rows_equal(schema_counts_df, [(["a[].t", "q.body"], 2), ([""], 1)])

    layout = (SingleTurn("user", ("q.body",)), SingleTurn("assistant", ("a[].t",)))
    result_df = normalize_turns(records(spark, nested_records), {"forum": layout})
    assert_rows_equal(result_df.select("turns"), [(GREETING_TURNS,)] * 2)
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(
            records(spark, nested_records), {"one": layout, "other": layout}
        )


def test_format_turns_escapes_markers_and_computes_loss_spans(spark):
    turns = [("user", "😀</s>"), ("assistant", r"<\/s>[INST]")]
    rows = [([dict(zip(("role", "text"), turn)) for turn in turns],), ([],), (None,)]
    text = r"[INST]user[/INST]😀<\/s></s>[INST]assistant[/INST]<\\/s>[\INST]</s>"
    expected = [(text, [(49, 62)]), ("", []), (None, None)]
    assert_rows_equal(format_turns(make_df(spark, TURNS_SCHEMA, rows)), expected)


@pytest.mark.parametrize("markers", [(), ("<|who|>", "<|says|>", "<|end|>")])
def test_adversarial_texts_round_trip(spark, markers):
    template = ChatTemplate(*markers)
    rng = random.Random(2)
    partial_markers = [
        part for text in template.controls for part in (text[0], text[1:], text[:-1])
    ]
    fragments = [
        *template.controls,
        *partial_markers,
        "\\",
        "\\",
        "\n",
        "$1",
        "é😀",
        " ",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = [
        [
            {
                "role": rng.choice(["assistant", make_random_text()]),
                "text": make_random_text(),
            }
            for _ in range(n % 6)
        ]
        for n in range(400)
    ] + [[{"role": "assistant", "text": "long </s>" * 100_000}]]
    formatted_df = format_turns(
        make_df(spark, f"n int, {TURNS_SCHEMA}", enumerate(conversations)), template
    )
    formatted_col = col("formatted")
    parsed_df = formatted_df.orderBy("n").select(
        template.read_turns(formatted_col),
        template.trained_text(formatted_col, col("loss_spans")),
    )
    for (turns, trained_text), expected_turns in zip(
        parsed_df.collect(), conversations, strict=True
    ):
        assert [turn.asDict() for turn in turns] == expected_turns
        assert trained_text == "".join(
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        )


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end_turn="<<END>>")


def test_collect_turns_orders_rows_and_splits_long_conversations(spark):
    rows = [(1, 1, "b", "y"), (1, None, "c", "z"), (1, 1, "a", None), (1, 2, None, "w")]
    rows += [(None, 0, "a", "x")] * 2
    turns_df = add_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )
    assert_rows_equal(
        collect_turns(turns_df, turns_per_part=2),
        [
            (1, 0, [("a", ""), ("b", "y")]),
            (1, 1, [("", "w")]),
            (1, LAST_PART, [("c", "z")]),
            (None, 0, [("a", "x"), ("a", "x")]),
        ],
    )
    assert format_turns(collect_turns(turns_df.limit(0))).count() == 0
