"""Tests for forum parsing, ticker mentions and trending. All posts and comments are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.building import (
    SCAN_TIME,
    list_data_files,
    frame,
    append_input_files,
    listing,
    post,
    thread,
)
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tickframe import presets
from tickframe.operators import forum, trending
from tickframe.operators.list_edits import list_changes, initial_members
from tickframe.operators.watchlist import promotion_decisions, promotion_requests
from tickframe.plans.forum import merge_post_mentions
from tickframe.queries import trending as queries
from tickframe.sources.inputs import Inputs
from tickframe.sources.scans import Scans
from tickframe.sources.symbol_lists import get_list_path
from tickframe.sources.tables import POST_MENTIONS, TRENDING, WATCHLIST_ADDITIONS

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def make_scans(spark, listings, threads=()) -> Scans:
    excluded_df = frame(spark, [("YOLO",)], "ticker string")
    return Scans(
        frame(spark, listings, "forum_listings"),
        frame(spark, threads, "forum_threads"),
        excluded_df,
    )


def test_ticker_mention_extraction_rules(spark):
    mentions_by_text = {
        "$KWOJ and $ZQVA": {"KWOJ": 1, "ZQVA": 1},
        "KWOJ, ZQVA. JYQO! QZEL?": {"KWOJ": 1, "ZQVA": 1, "JYQO": 1, "QZEL": 1},
        "$F but not G": {"F": 1},
        "$KWOJ $KWOJ KWOJ": {"KWOJ": 2},
        "KWOJ KWOJ KWOJ.B": {"KWOJ": 1},
        "us$KWOJ $$ZQVA 🚀JYQO": {"KWOJ": 1, "ZQVA": 1, "JYQO": 1},
        "$kwoj Kwoj KWOJ2 _KWOJ_ TOOLONG $TOOLONG": {},
        "ÉCOLE GRÖSSE $KWOJé 買KWOJ 𝐀KWOJ KWOJ𝐀 KWOJ²": {},
        "YOLO $YOLO": {},
    }
    mentions_df = make_scans(
        spark, [listing(1, [post(text, text) for text in mentions_by_text])]
    ).post_mentions()
    expected = sorted(
        (text, *ticker_count)
        for text, counts in mentions_by_text.items()
        for ticker_count in counts.items()
    )
    assert to_sorted_tuples(mentions_df, "post_id", "ticker", "mentions") == expected


def test_finds_mention_at_end_of_very_long_text(spark):
    long_post = post("long", "", "word " * 200_000 + "$KWOJ")
    assert to_sorted_tuples(
        make_scans(spark, [listing(1, [long_post])]).mentions(), "ticker"
    ) == [("KWOJ",)]


def test_inputs_without_word_lists_use_the_default_stop_words(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        forum_listings=[listing(1, [post("p", "THE CEO said YOLO KWOJ")])],
        forum_threads=[],
    )
    assert to_sorted_tuples(Scans.of(Inputs(spark, data_dir)).mentions(), "ticker") == [
        ("KWOJ",)
    ]


def test_page_is_truncated_to_100_entries_before_dropping_invalid_entries(spark):
    entries = [
        7,
        {"data": {"id": "timeless"}},
        *({"data": post(f"p{i:03}", "")} for i in range(120)),
    ]
    page = listing(1, [], body=json.dumps({"data": {"children": entries}}))
    posts = to_sorted_tuples(
        forum.parse_posts(frame(spark, [page], "forum_listings")), "post_id"
    )
    assert posts == [(f"p{i:03}",) for i in range(98)]


def test_post_deduplication_prefers_latest_fetch_then_highest_page_then_first_entry(
    spark,
):
    pages = [
        listing(9, [post("p", "fetched earlier")]),
        listing(1, [post("p", "lower page")], fetched_at=SCAN_TIME + HOUR),
        listing(
            2,
            [post("p", "wins", None), post("p", "later entry")],
            fetched_at=SCAN_TIME + HOUR,
        ),
    ]
    assert to_sorted_tuples(
        forum.parse_posts(frame(spark, pages, "forum_listings")), "title", "selftext"
    ) == [("wins", "")]


def test_includes_comments_only_for_posts_within_lookback_window(spark):
    posts = [
        post("edge", "a", "b", SCAN_TIME - DAY),
        post("old", "", "", SCAN_TIME - DAY - timedelta(microseconds=1)),
    ]
    threads = [
        thread(1, "edge", [None, *["same"] * 30]),
        thread(2, "edge", [], body='{"error": 429}', fetched_at=SCAN_TIME + HOUR),
        thread(3, "old", ["dropped"]),
        thread(4, "unlisted", ["dropped"]),
    ]
    messages_df = forum.forum_messages(
        make_scans(spark, [listing(1, posts)], threads).posts_with_text()
    )
    assert to_sorted_tuples(messages_df, "position", "text") == [
        (0, "a b"),
        (1, ""),
        *((position, "same") for position in range(2, 21)),
    ]


def test_skipped_tickers_count_toward_promotion_limit_and_tickers_are_added_once(spark):
    counts_by_scan = {
        SCAN_TIME: {"OLD": 50, "AAA": 10, "BBB": 9},
        SCAN_TIME
        + DAY: {"OLD": 30, "AAA": 30, "BBB": 20, "CCC": 15, "DDD": 12, "EEE": 12},
    }
    rows = [
        (scan_at, "quillpit", *ticker_count)
        for scan_at, counts in counts_by_scan.items()
        for ticker_count in counts.items()
    ]
    mentions_df = frame(
        spark,
        rows,
        "scan_at timestamp_ntz, community string, ticker string, mentions bigint",
    )
    totals_df = trending.trending_totals(mentions_df)
    members_df = initial_members(
        frame(spark, [(1, "OLD")], "watchlist"), frame(spark, [], "ignore_list")
    )
    decisions_df = promotion_decisions(
        totals_df,
        list_changes(members_df, promotions=promotion_requests(totals_df)).to_frame(),
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(
            decisions_df, "scan_at", "position", "ticker", "decision"
        )
    ] == [
        ("OLD", "already_in_watchlist"),
        ("AAA", "added"),
        ("BBB", "below_threshold"),
        ("AAA", "already_in_watchlist"),
        ("OLD", "already_in_watchlist"),
        ("BBB", "added"),
        ("CCC", "added"),
        ("DDD", "added"),
    ]


def test_same_day_scans_replace_snapshot_and_accumulate_watchlist_additions(
    spark, tmp_path, lake
):
    morning = SCAN_TIME - 12 * HOUR
    evening = SCAN_TIME
    failed_scan_at = SCAN_TIME + DAY
    pages = [
        listing(1, [post("a", "$ZZZ " * 10)], morning),
        listing(2, [post("b", "$BBB " * 11)], evening),
        listing(3, [], failed_scan_at, body=None),
    ]
    data_dir = append_input_files(
        tmp_path,
        forum_listings=pages,
        forum_threads=[],
        watchlist=[(5, "OLD"), (9, "OLD")],
    )

    def run_scan(scan_at):
        result_df = queries.forum_scan_job(spark, data_dir, lake.root, scan_at)
        return to_sorted_tuples(result_df, "ticker", "decision", "watchlist_size")

    assert run_scan(morning) == [("ZZZ", "added", 2)]
    assert run_scan(evening) == [("BBB", "added", 3)]
    assert run_scan(morning) == [("ZZZ", "added", 3)]
    assert run_scan(failed_scan_at) == []

    snapshots = to_sorted_tuples(
        trending.snapshot_rows(lake.read(TRENDING)),
        "scan_at",
        "ticker",
        "total_unique_tickers",
    )
    assert snapshots == [(evening, "BBB", 1), (failed_scan_at, None, 0)]
    assert to_sorted_tuples(lake.read(WATCHLIST_ADDITIONS), "date", "ticker") == [
        (SCAN_TIME.date(), "BBB"),
        (SCAN_TIME.date(), "ZZZ"),
    ]
    watchlist_dir = get_list_path(lake, "watchlist")
    assert [
        json.loads(Path(watchlist_dir, name).read_text())
        for name in list_data_files(watchlist_dir)
    ] == [["OLD", "ZZZ", "BBB"]]


def test_views_over_stored_snapshots_match_reference_sql(spark, small_dir, lake):
    queries.daily_trending(spark, small_dir, lake.root)
    for view, sql in {
        queries.trending_as_of: queries.TRENDING_AS_OF_SQL,
        presets.mention_matrix: presets.MENTION_MATRIX_SQL,
        queries.trending_history: queries.TRENDING_HISTORY_SQL,
    }.items():
        assert_same_rows(
            view(spark, small_dir, lake_root=lake.root), run_sql(sql, small_dir)
        )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_merge_is_order_independent_and_uses_latest_post_version_even_without_mentions(
    spark, lake, order
):
    pages = [
        listing(
            1, [post("erased", "$AAA"), post("moved", "$BBB"), post("kept", "$CCC")]
        ),
        listing(
            2,
            [
                post("erased", "gone"),
                post("moved", "$DDD", created_at=SCAN_TIME + 5 * HOUR),
            ],
            SCAN_TIME + 6 * HOUR,
        ),
    ]
    for page_index in order:
        merge_post_mentions(lake, make_scans(spark, [pages[page_index]]))
    assert to_sorted_tuples(lake.read(POST_MENTIONS), "post_id", "ticker") == [
        ("kept", "CCC"),
        ("moved", "DDD"),
    ]
