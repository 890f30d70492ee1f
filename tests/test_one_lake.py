"""Test that jobs sharing a lake use each other's output correctly, regardless of run order or reruns."""

import json
from datetime import timedelta

import pytest

from tests.building import (
    MONDAY,
    SCAN_TIME,
    append_input_files,
    listing,
    post,
    make_quote_body,
    make_quote_series,
    make_response,
)
from tests.comparing import to_records, to_sorted_tuples
from tickframe.queries import (
    ingest,
    lists,
    quotes,
    reports,
    runs,
    signals,
    streams,
    trending,
)
from tickframe.settings import ScanSettings
from tickframe.sources.lake import RUN_LOG
from tickframe.sources.tables import LIST_EDITS, LIST_HISTORY, WATCHLIST_ADDITIONS

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def page(listing_id: int, scan_at, *tickers: str, **fields) -> dict:
    """Build a listing page with enough mentions to promote each ticker, in descending order of mention count."""
    text = " ".join(f"${ticker} " * (20 - i) for i, ticker in enumerate(tickers))
    return listing(
        listing_id,
        [post(f"p{listing_id}", text, created_at=scan_at)],
        scan_at,
        **fields,
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    surge_only_config = {
        "buy_signals": {"enabled": True, "rules": {"momentum_surge": {"enabled": True}}}
    }
    return append_input_files(
        tmp_path,
        stock_quotes=make_quote_series("ZQVA", [100] * 8),
        quote_responses=[
            make_response(
                1,
                make_quote_body(price="110", previous_close="100"),
                fetched_at=MONDAY + 2 * DAY,
            )
        ],
        forum_listings=[page(1, SCAN_TIME, "KWOJ", "JUNK")],
        forum_threads=[],
        watchlist=[(1, "ZQVA")],
        signal_settings=[("careful", json.dumps(surge_only_config))],
    )


def test_saved_lists_apply_to_scans_and_reports(spark, tmp_path, data_dir, lake):
    append_input_files(
        tmp_path, list_edits=[(1, "ignore", SCAN_TIME + HOUR, "junk", "add")]
    )
    lists.list_edit_job(spark, data_dir, lake.root)
    assert to_sorted_tuples(
        trending.forum_scan_job(spark, data_dir, lake.root), "ticker", "decision"
    ) == [("KWOJ", "added")]
    trending_df = trending.trending_as_of(spark, data_dir, lake.root)
    assert set(to_sorted_tuples(trending_df, "ticker", "in_watchlist")) == {
        ("KWOJ", True)
    }
    overview_df = reports.portfolio_overview(spark, data_dir, lake.root)
    assert to_sorted_tuples(overview_df, "position", "symbol") == [
        (1, "ZQVA"),
        (2, "KWOJ"),
    ]
    assert to_sorted_tuples(
        streams.stream_scan_counts(spark, data_dir, lake.root), "tickers", "mentions"
    ) == [(1, 20)]


def test_streamed_edits_invalidate_saved_lists_and_apply_to_next_scan(
    spark, tmp_path, data_dir, lake
):
    append_input_files(
        tmp_path, list_edits=[(1, "watchlist", SCAN_TIME - DAY, "VXUQ", "add")]
    )
    lists.list_edit_job(spark, data_dir, lake.root)
    append_input_files(
        tmp_path, list_edits=[(2, "ignore", SCAN_TIME - HOUR, "junk", "add")] * 2
    )
    streams.stream_list_edits(spark, data_dir, lake.root)
    assert to_sorted_tuples(lake.read(LIST_EDITS), "edit_id", "ticker") == [
        (1, "VXUQ"),
        (2, "JUNK"),
    ]
    assert to_sorted_tuples(
        trending.forum_scan_job(spark, data_dir, lake.root), "ticker", "decision"
    ) == [("KWOJ", "added")]


def test_later_removal_survives_rerun_and_earlier_removal_does_not_undo_promotion(
    spark, tmp_path, data_dir, lake
):
    trending.watchlist_merge(spark, data_dir, lake.root)
    edits = [
        (1, "watchlist", SCAN_TIME + HOUR, "JUNK", "remove"),
        (2, "watchlist", SCAN_TIME - 9 * DAY, "KWOJ", "remove"),
    ]
    append_input_files(tmp_path, list_edits=edits)
    assert to_sorted_tuples(
        lists.list_edit_job(spark, data_dir, lake.root), "ticker"
    ) == [("KWOJ",), ("ZQVA",)]
    assert to_sorted_tuples(trending.watchlist_merge(spark, data_dir, lake.root)) == [
        ("KWOJ", 2, SCAN_TIME.date(), 20),
        ("ZQVA", 1, None, None),
    ]


def test_edits_apply_before_scan_and_only_subsequent_scan_restores_removed_ticker(
    spark, tmp_path, data_dir, lake
):
    next_scan_at = SCAN_TIME + 6 * HOUR
    edits = [
        (1, "ignore", SCAN_TIME, "JUNK", "add"),
        (2, "ignore", next_scan_at, "JUNK", "remove"),
        (3, "watchlist", next_scan_at, "KWOJ", "remove"),
        (4, "watchlist", next_scan_at + HOUR, "JUNK", "remove"),
        (5, "watchlist", next_scan_at + HOUR, "KWOJ", "add"),
    ]
    pages = [
        page(2, next_scan_at, "JUNK", "KWOJ", "ZQVA"),
        page(3, next_scan_at, "ELSE", community="other"),
    ]
    append_input_files(tmp_path, list_edits=edits, forum_listings=pages)
    scan_settings = ScanSettings(communities=["quillpit"])
    for _ in range(2):
        assert to_sorted_tuples(
            trending.steered_scan_job(spark, data_dir, lake.root, scan_settings)
        ) == [
            (SCAN_TIME, "KWOJ", 20, 1, "added", True),
            (next_scan_at, "JUNK", 20, 1, "added", False),
            (next_scan_at, "KWOJ", 19, 2, "added", True),
            (next_scan_at, "ZQVA", 18, 3, "already_in_watchlist", True),
        ]
    assert lake.read(WATCHLIST_ADDITIONS).count() == 3
    assert to_sorted_tuples(lake.read(LIST_HISTORY), "edit_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_end_of_day_job_parses_only_new_or_changed_scans(
    spark, tmp_path, data_dir, lake
):
    append_input_files(
        tmp_path,
        forum_listings=[
            page(2, SCAN_TIME - DAY, "OLD"),
            page(3, SCAN_TIME - 2 * DAY, "OLDER"),
        ],
    )
    runs.end_of_day_job(spark, data_dir, lake.root)
    append_input_files(
        tmp_path,
        forum_listings=[page(4, SCAN_TIME, "LATE"), page(5, SCAN_TIME + HOUR, "NEWS")],
    )
    digest_df = runs.end_of_day_job(spark, data_dir, lake.root)
    assert to_sorted_tuples(digest_df.where("section = 'additions'"), "symbol") == [
        ("JUNK",),
        ("KWOJ",),
        ("LATE",),
        ("NEWS",),
    ]
    log_entries = to_records(
        lake.read(RUN_LOG).where("step = 'forum_scans'").orderBy("recorded_at")
    )
    assert [dict(entry["figures"])["parsed"] for entry in log_entries] == ["3", "2"]


def test_queries_use_ingested_quotes_symbol_filter_and_saved_profile(
    spark, data_dir, lake
):
    ingest.quote_ingest_job(spark, data_dir, lake.root)
    assert to_sorted_tuples(quotes.latest_quotes(spark, data_dir), "price") == [(100,)]
    assert to_sorted_tuples(
        quotes.latest_quotes(spark, data_dir, lake.root), "price"
    ) == [(110,)]
    assert to_sorted_tuples(
        quotes.signed_movers(spark, data_dir, lake.root), "change_pct"
    ) == [(10,)]
    assert to_sorted_tuples(
        quotes.quote_coverage_gaps(spark, data_dir, lake.root), "missed_days"
    ) == [(1,)]
    signals_df = signals.buy_signal_job(spark, data_dir, lake.root, profile="careful")
    assert to_sorted_tuples(signals_df, "signal") == [("Momentum Surge",)]
    assert signals.buy_signal_job(
        spark, data_dir, lake.root, rebuild=False, profile="unknown"
    ).isEmpty()
    assert to_sorted_tuples(
        reports.symbol_detail(spark, data_dir, symbol="NONE"), "symbol", "avg_price"
    ) == [("NONE", None)]


def test_live_portfolio_joins_all_lake_data_for_one_symbol(
    spark, tmp_path, data_dir, lake
):
    append_input_files(tmp_path, list_edits=[])
    assert to_sorted_tuples(
        runs.live_portfolio_job(
            spark, data_dir, lake.root, profile="careful", symbol="ZQVA"
        )
    ) == [
        (
            "ZQVA",
            1,
            "start",
            MONDAY + 2 * DAY,
            110,
            10,
            1,
            110,
            "Bullish",
            None,
            "High",
            ["Momentum Surge"],
        )
    ]
