"""Tests for JSON parsing without tickframe's session config. Bodies are synthetic and often intentionally malformed."""

import json

import pytest

from tests.building import (
    frame,
    append_input_files,
    listing,
    post,
    make_quote_body,
    make_quote_series,
    make_response,
    thread,
)
from tests.comparing import to_sorted_tuples
from tickframe.operators.json_bodies import with_json
from tickframe.queries.forum import scan_comments, scan_posts
from tickframe.queries.ingest import response_outcomes
from tickframe.queries.signals import signals_by_profile

TRAILING_FRAGMENTS = [',"x":1', '},{"y":1', ",1", "],[1", "]", "}", " x"]


@pytest.fixture
def plain(spark):
    return spark.newSession()


def with_duplicate_key(body: str) -> str:
    return '{"x": 1, "x": 2, ' + body[1:]


def make_nested_body(depth: int) -> str:
    return (
        '{"data": {"children": [{"data": {"body": "a \\" ]}", "replies": ' * depth
        + "null"
        + "}}]}}" * depth
    )


def test_parses_only_single_complete_json_documents(plain):
    nested_body = f'{{"b": {make_nested_body(300)}, "a": 3}}'
    valid_cases = {' {"a": 1}\n': 1, '{"a": 1, "a": 2}': 2, nested_body: 3}
    invalid_bodies = [
        None,
        "",
        '{"a": 1',
        "{'a': 1}",
        '[{"a": 1}]',
        nested_body[:-1],
        nested_body + "}",
    ]
    invalid_bodies += ['{"a": 1}' + suffix for suffix in TRAILING_FRAGMENTS]
    bodies_df = frame(
        plain, [(body,) for body in [*valid_cases, *invalid_bodies]], "body string"
    )
    assert dict(
        with_json(bodies_df, "a", ".a", "int").collect()
    ) == valid_cases | dict.fromkeys(invalid_bodies)


def test_response_parsing_allows_duplicate_keys_but_rejects_trailing_text_and_float_volume(
    plain, tmp_path
):
    expected = {
        **{make_quote_body() + suffix: "bad_response" for suffix in TRAILING_FRAGMENTS},
        with_duplicate_key(make_quote_body()): "accepted",
        make_quote_body(volume=1000, price=150.0): "accepted",
        make_quote_body(volume=1000.0): "parse_error",
        make_quote_body(volume=1e30): "parse_error",
        make_quote_body(volume=2**63): "parse_error",
    }
    data_dir = append_input_files(
        tmp_path,
        quote_responses=[
            make_response(response_id, body)
            for response_id, body in enumerate(expected)
        ],
    )
    assert to_sorted_tuples(
        response_outcomes(plain, data_dir), "response_id", "outcome"
    ) == list(enumerate(expected.values()))


def test_page_parsing_allows_duplicate_keys_and_deep_nesting_but_rejects_trailing_text(
    plain, tmp_path
):
    duplicate_key_page = listing(1, [post("kept", "")])
    trailing_text_page = listing(2, [post("lost", "")])
    thread_body = thread(1, "kept", ["first", "second"])["body"]
    data_dir = append_input_files(
        tmp_path,
        forum_listings=[
            {
                **duplicate_key_page,
                "body": with_duplicate_key(duplicate_key_page["body"]),
            },
            {
                **trailing_text_page,
                "body": trailing_text_page["body"] + TRAILING_FRAGMENTS[0],
            },
        ],
        forum_threads=[
            thread(
                1,
                "repeats",
                [],
                body=thread_body.replace('"first"', '"first", "x": 1, "x": 2'),
            ),
            thread(
                2,
                "deep",
                [],
                body=thread_body.replace(
                    '"first"', f'"first", "replies": {make_nested_body(210)}'
                ),
            ),
            thread(3, "trails", [], body=thread_body + ",1"),
        ],
    )
    assert to_sorted_tuples(scan_posts(plain, data_dir), "post_id") == [("kept",)]
    comments = to_sorted_tuples(scan_comments(plain, data_dir), "post_id", "text")
    assert comments == [
        (post_id, text)
        for post_id in ("deep", "repeats")
        for text in ("first", "second")
    ]


def test_profile_applies_only_its_own_rules_and_requires_valid_json(plain, tmp_path):
    def make_profile(enabled=True, **rule_params) -> str:
        return json.dumps(
            {
                "buy_signals": {
                    "enabled": enabled,
                    "rules": {"momentum_surge": {"enabled": True, **rule_params}},
                }
            }
        )

    profiles = {
        "at_threshold": make_profile(min_momentum_pct=4),
        "at_twice": make_profile(min_momentum_pct=2),
        "null_is_default": make_profile(min_momentum_pct=None),
        "repeats": with_duplicate_key(make_profile()),
        "too_high": make_profile(min_momentum_pct=4.001),
        "off": make_profile(enabled=False),
        "trails": make_profile() + TRAILING_FRAGMENTS[0],
    }
    data_dir = append_input_files(
        tmp_path,
        stock_quotes=make_quote_series("ZQVA", [100] * 8 + [104]),
        signal_settings=list(profiles.items()),
    )
    assert to_sorted_tuples(
        signals_by_profile(plain, data_dir), "profile_name", "signal", "strength"
    ) == [
        ("at_threshold", "Momentum Surge", "moderate"),
        ("at_twice", "Momentum Surge", "strong"),
        ("null_is_default", "Momentum Surge", "moderate"),
        ("repeats", "Momentum Surge", "moderate"),
    ]
