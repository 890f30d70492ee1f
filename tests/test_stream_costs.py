"""Test that micro-batch cost scales with the incoming data rather than the stored history."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.building import (
    MONDAY,
    SCAN_TIME,
    list_data_files,
    append_input_files,
    listing,
    post,
    quote,
    make_quote_series,
)
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tickframe.queries import analytics, signals, streams
from tickframe.settings import StreamSettings
from tickframe.sources.tables import LATEST_QUOTES
from tickframe.streaming import runner

DAY = timedelta(days=1)


def corrupt_old_partitions(lake_root: str, cutoff_date: str) -> None:
    """Corrupt the Parquet files in partitions before the cutoff date, so that any job that opens one fails."""
    old_files = [
        path
        for path in Path(lake_root).rglob("date=*/*.parquet")
        if path.parent.name < f"date={cutoff_date}"
    ]
    assert old_files
    for path in old_files:
        path.write_bytes(b"spoiled")


@pytest.mark.parametrize(
    ("query", "sql", "day"),
    [
        (streams.stream_daily_stats, analytics.DAILY_STATS_SQL, "date"),
        (streams.stream_buy_signals, signals.SIGNAL_HISTORY_SQL, "quoted_at"),
    ],
    ids=["daily_stats", "signals"],
)
def test_new_and_late_quotes_read_only_required_date_partitions(
    spark, tmp_path, lake, query, sql, day
):
    history = make_quote_series(
        "ZQVA", [100 + i % 11 for i in range(270)], step=DAY / 10
    )
    query(spark, append_input_files(tmp_path, stock_quotes=history), lake.root)
    corrupt_old_partitions(lake.root, "2025-03-20")
    incoming_quotes = [("ZQVA", 27, 150), ("ZQVA", 24, 50), ("NEW", 27, 1)]
    batch = [
        quote(1000 + price, symbol, MONDAY + days * DAY, price)
        for symbol, days, price in incoming_quotes
    ]
    result_df = query(
        spark, append_input_files(tmp_path, stock_quotes=batch), lake.root
    )
    recent_files = [
        uri
        for uri in result_df.inputFiles()
        if uri.rpartition("date=")[2] >= "2025-03-20"
    ]
    stored_df = spark.read.option(
        "basePath", recent_files[0].rpartition("/date=")[0]
    ).parquet(*recent_files)
    assert_same_rows(
        stored_df.select(*result_df.columns),
        run_sql(f"FROM ({sql}) WHERE {day} >= '2025-03-20'", tmp_path),
    )
    assert not list(Path(lake.root).glob("streams/*/checkpoint/state"))


@pytest.mark.parametrize("query", [streams.stream_trending, streams.stream_scan_counts])
def test_new_pages_read_only_partitions_for_their_post_dates(
    spark, tmp_path, lake, query
):
    def make_page(scan_day: int, post_day: int) -> dict:
        return listing(
            scan_day,
            [
                post(
                    f"p{post_day}", "$KWOJ $KWOJ", created_at=SCAN_TIME + post_day * DAY
                )
            ],
            SCAN_TIME + scan_day * DAY,
        )

    query(
        spark,
        append_input_files(
            tmp_path,
            forum_listings=[make_page(day, day) for day in range(20)],
            forum_threads=[],
        ),
        lake.root,
    )
    corrupt_old_partitions(lake.root, "2025-03-20")
    files_before = list_data_files(Path(lake.root, "forum"))
    query(
        spark,
        append_input_files(tmp_path, forum_listings=[make_page(20, 19)]),
        lake.root,
    )
    assert list_data_files(Path(lake.root, "forum")) - files_before


def test_log_batch_compacts_small_files_and_is_idempotent(spark, lake, monkeypatch):
    monkeypatch.setattr(runner, "MAX_SMALL_FILES", 3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log_df, _ = runner.log_batch(
            lake,
            "numbers",
            spark.range(1).selectExpr("id", "7 AS bucket"),
            batch_id,
            "bucket",
        )
        assert len(list_data_files(lake.root)) <= 3
    assert to_sorted_tuples(log_df, "batch_id") == [
        (batch_id,) for batch_id in range(5)
    ]


def test_key_bucket_count_cannot_change_after_first_run(spark, tmp_path, lake):
    data_dir = append_input_files(
        tmp_path, stock_quotes=[quote(i, f"S{i}", MONDAY, 1) for i in range(50)]
    )
    streams.stream_latest_quotes(
        spark, data_dir, lake.root, StreamSettings(key_buckets=3)
    )
    assert lake.partition_names(LATEST_QUOTES) == ["0", "1", "2"]
    with pytest.raises(ValueError, match="key_buckets=3"):
        streams.stream_latest_quotes(spark, data_dir, lake.root)
