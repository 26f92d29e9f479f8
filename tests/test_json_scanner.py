"""Tests for JSON exceeding Spark's parser limits. All payloads, valid or not, are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import NullType

from starloom.domains.awards.search import standardize_search_results
from starloom.domains.games.feeds import parse_ownership_records
from starloom.functions.json_scanner import MalformedJson, read_document
from starloom.sources.extracts import SCHEMAS
from starloom.sources.responses import Feed, count_outcomes, with_outcome
from tests.compare import collect_by_key, collect_sorted_rows

DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100
JSON_FRAGMENTS = [
    *'[]{}:,"\\ \n\t-+.0',
    '"a"',
    '"a":',
    "12",
    "e3",
    "true",
    "null",
    "\\u00e9",
    "NaN",
    "[]",
]


@pytest.fixture
def landed(table):
    def make_responses(payloads, feed="f"):
        rows = [
            (seq, feed, "k", None, 200, payload) for seq, payload in enumerate(payloads)
        ]
        return table(SCHEMAS["api_responses"], rows)

    return make_responses


def accepts(parser, text):
    try:
        parser(text)
    except (MalformedJson, json.JSONDecodeError, KeyError):
        return False
    return True


@settings(max_examples=1500, deadline=None)
@given(
    st.sampled_from(
        ["", '{"a": [1, {"b": -0.5e+2}, "x\\n"], "": {}, "c": [[], true]}']
    ),
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join),
    st.integers(0, 60),
    st.integers(0, 3),
)
def test_scanner_accepts_same_inputs_as_stdlib_json(
    base_text, insertion, offset, delete_count
):
    text = base_text[:offset] + insertion + base_text[offset + delete_count :]
    is_valid = accepts(
        lambda text: json.loads(text, parse_constant={}.__getitem__), text
    )
    assert accepts(lambda text: read_document(text, NullType()), text) == is_valid


def test_oversized_payloads_are_classified_correctly_without_failing_job(landed):
    valid = [
        DEEPLY_NESTED_JSON,
        "1" * 5000,
        f'{{"{"n" * 60_000}": 1}}',
        "[[]," * 50_000 + "0" + "]" * 50_000,
    ]
    malformed = [
        "<html>wait" + "." * 1200,
        '{"a": "' + "1" * 1200,
        DEEPLY_NESTED_JSON + "]",
        f'{{"a": {DEEPLY_NESTED_JSON},}}',
    ]
    malformed.append("[" * 1100 + "}" + "]" * 1099)
    responses_df = landed(valid + malformed)
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            with_outcome(responses_df), "response_seq", "outcome"
        )
    ]
    assert outcomes == ["usable"] * len(valid) + ["malformed"] * len(malformed)
    assert Feed("f", "a int").usable(responses_df).count() == len(valid)
    assert count_outcomes(responses_df, ["f"])["unusable"] == len(malformed)


def test_string_over_twenty_million_characters_is_not_truncated(landed):
    responses_df = landed([json.dumps({"text": "x" * 21_000_000, "n": 1})])
    parsed_df = Feed("f", "text string, n int").usable(responses_df)
    assert collect_sorted_rows(parsed_df.selectExpr("length(body.text)", "body.n")) == [
        (21_000_000, 1)
    ]


def test_oversized_string_in_variant_field_does_not_fail_job(landed):
    responses_df = landed([json.dumps({"any": "x" * 21_000_000, "n": 1})])
    parsed_df = Feed("f", "any variant, n int").usable(responses_df)
    assert collect_sorted_rows(
        parsed_df.selectExpr("length(string(body.any))", "body.n")
    ) == [(21_000_000, 1)]


def test_scanner_type_coercion_matches_spark_parser(landed):
    values = [
        *(
            "null",
            "true",
            "0",
            "-0.9",
            "6.9",
            "1e2",
            "1e30",
            "2147483648",
            "9223372036854775807",
        ),
        *(
            "9223372036854775808",
            "0e99999",
            '""',
            '"6"',
            '"\\u00e9\\ud83d\\ude00\\ud83d\\"😀"',
        ),
        *(
            "[]",
            "{}",
            '[{"x": 1}, 5, null, {"x": "2"}, []]',
            '{"x": 1, "x": 2.5, "y": {"x": 3}}',
        ),
    ]
    schema = """a string, b int, c bigint, d double, e boolean, f array<struct<x double>>,
        g struct<x int, y struct<x int>>, h map<string, struct<x int>>, i array<array<int>>"""
    json_fields = [
        ", ".join(f'"{name}": {value}' for name in "abcdefghi") for value in values
    ]
    payloads = [
        f'{{"skipped": {extra}, {text}}}'
        for extra in ("0", DEEPLY_NESTED_JSON)
        for text in json_fields
    ]
    bodies = collect_by_key(
        Feed("f", schema).usable(landed(payloads)), "response_seq", "body"
    )
    for i, value in enumerate(values):
        assert bodies[i + len(values)] == bodies[i], value


def test_envelopes_amounts_and_tag_order_are_parsed_beyond_spark_limits(landed):
    records = [
        f'{{"Award ID": "a", "Award Amount": {amount}, "x": {DEEPLY_NESTED_JSON}}}'
        for amount in (2.5, '" 7"')
    ]
    pages = [records[0], f"[{records[1]}]", f'{{"data": 1, "items": [{records[0]}]}}']
    awards_df = standardize_search_results(landed(pages, "award_search"))
    assert collect_sorted_rows(awards_df, "response_seq", "award_amount") == [
        (0, 2.5),
        (1, 7),
        (2, 2.5),
    ]

    ownership_df = landed(
        [f'{{"10": {{"x": {DEEPLY_NESTED_JSON}, "tags": {{"Z": 9, "A": 1}}}}}}'],
        "ownership",
    )
    assert collect_sorted_rows(
        parse_ownership_records(ownership_df), "app_id", "tags"
    ) == [("10", ["Z", "A"])]
