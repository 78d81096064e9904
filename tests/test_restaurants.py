from __future__ import annotations

import json
from dataclasses import replace

import pytest
from nightrate.sources.search_pages import audit_pages
from nightrate.streaming.jobs import stream_restaurant_snapshot
from tests.builders import make_business, make_search_response, table

INCOMPLETE_BUSINESSES = [
    make_business("no price", without=["price"]),
    make_business("null price", price=None),
    make_business("no rating", without=["rating"]),
    make_business("null location", location=None),
    make_business("no zipcode", location={}),
    make_business("no longitude", coordinates={"latitude": 1}),
    None,
]


def test_audit_pages_validates_entire_response_body(spark):
    valid_body = json.dumps({"businesses": [make_business("Diner")]})
    # The malformed response bodies are synthetic test data.
    malformed = [
        "",
        valid_body[:-1],
        valid_body + "]",
        valid_body + " x",
        valid_body * 2,
        f"{valid_body},1",
        "{'a': 1}",
    ]
    wrong_schema = ["null", "[]", '{"error": {"businesses": []}}', '{"businesses": {}}']
    bodies = [
        None,
        *malformed,
        *wrong_schema,
        [],
        f" {valid_body}\n",
        [make_business("a"), *INCOMPLETE_BUSINESSES],
    ]
    pages_df = table(
        spark,
        "restaurant_pages",
        [make_search_response(n, body) for n, body in enumerate(bodies)],
    )
    assert [row[1:] for row in sorted(audit_pages(pages_df).collect())] == [
        ("missing", 0, 0, 0),
        *[("malformed", 0, 0, 0)] * len(malformed),
        *[("no_businesses", 0, 0, 0)] * len(wrong_schema),
        ("ok", 0, 0, 0),
        ("ok", 1, 0, 0),
        ("ok", 8, 7, 3),
    ]
