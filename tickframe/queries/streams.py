"""Structured Streaming jobs.

By default, each job processes the files added since its last run, then stops and returns its output table. With a
trigger ``interval`` such as ``"1 minute"``, it keeps running. ``files_per_batch`` limits the micro-batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from tickframe.queries.forum import (
    MESSAGE_MENTIONS_SQL,
    MESSAGES_SQL,
    POST_MENTIONS_SQL,
)
from tickframe.queries.ingest import INGESTED_QUOTES_SQL
from tickframe.queries.lists import LIST_EVENTS_SQL
from tickframe.settings import ScanSettings, SignalRules, StreamSettings
from tickframe.sources import tables
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists
from tickframe.sources.quotes import read_ingested_quotes
from tickframe.streaming import forum, lists, quotes, responses
from tickframe.workspace import materialize


def stream_quote_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Ingest quote responses as they arrive, writing each accepted response exactly once."""
    lake = Lake.open(spark, output_root)
    responses_df = Inputs(spark, data_dir).stream(
        "quote_responses", stream.files_per_batch
    )
    responses.stream_ingest(responses_df, lake, stream).awaitTermination()
    return read_ingested_quotes(lake)


PRICE_ALERTS_SQL = f"""
SELECT response_id, symbol, quoted_at AS fetched_at, if(move > 0.30, 'high', 'medium') AS severity,
    round(move * 100, 2) AS change_percent, previous_close AS old_price, price AS new_price
FROM (SELECT *, abs((price - previous_close) / nullif(previous_close, 0)) AS move FROM ({INGESTED_QUOTES_SQL}))
WHERE move > 0.20
"""


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Emit one alert for each new quote whose price moved more than 20% from its previous close."""
    lake = Lake.open(spark, output_root)
    responses_df = Inputs(spark, data_dir).stream(
        "quote_responses", stream.files_per_batch
    )
    responses.stream_price_alerts(responses_df, lake, stream).awaitTermination()
    return lake.read(tables.PRICE_ALERTS).drop("threshold", "date")


def stream_daily_stats(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally update daily statistics as quotes arrive, replacing the nightly rebuild."""
    lake = Lake.open(spark, output_root)
    quotes_df = Inputs(spark, data_dir).stream("stock_quotes", stream.files_per_batch)
    quotes.stream_daily_stats(quotes_df, lake, stream).awaitTermination()
    return lake.read(tables.DAILY_STATS)


LATEST_QUOTES_WITH_COUNT_SQL = """
SELECT symbol, quote_id, quoted_at, price, volume, previous_close, count(*) OVER (PARTITION BY symbol) AS quotes_seen
FROM stock_quotes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, quote_id DESC) = 1
"""


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert the latest quote for each symbol as quotes arrive."""
    lake = Lake.open(spark, output_root)
    quotes_df = Inputs(spark, data_dir).stream("stock_quotes", stream.files_per_batch)
    quotes.stream_latest_quotes(quotes_df, lake, stream).awaitTermination()
    return lake.read(tables.LATEST_QUOTES).drop("bucket")


def stream_buy_signals(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
    rules: SignalRules = SignalRules(),
) -> DataFrame:
    """Evaluate the buy rules on each symbol's incoming quotes and correct stored signals for late-arriving data."""
    lake = Lake.open(spark, output_root)
    quotes_df = Inputs(spark, data_dir).stream("stock_quotes", stream.files_per_batch)
    quotes.stream_signals(quotes_df, lake, stream, rules).awaitTermination()
    return lake.read(tables.SIGNAL_HISTORY).drop("date")


TRENDING_WINDOWS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY mentions DESC, ticker)::INT AS position FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(hours_back) AS window_start, ticker,
        window_start + INTERVAL 24 HOUR AS window_end, sum(mentions)::BIGINT AS mentions
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ({POST_MENTIONS_SQL})) GROUP BY window_start, ticker
) WHERE mentions >= 2
"""


def stream_trending(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Update mention counts over 24-hour windows that slide every 6 hours as forum pages arrive."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.open(spark, output_root)
    forum.stream_trending(
        *_read_forum_sources(inputs, lake, stream), lake, stream, scan
    ).awaitTermination()
    return lake.read(tables.TRENDING_WINDOWS).drop("date")


SCAN_COUNTS_SQL = f"""
SELECT scan_at, community, pages, coalesce(posts, 0) AS posts, coalesce(comments, 0) AS comments,
    coalesce(mentions, 0) AS mentions, coalesce(tickers, 0) AS tickers
FROM (SELECT scan_at, community, count(DISTINCT listing_id) AS pages FROM forum_listings GROUP BY ALL)
LEFT JOIN (
    SELECT scan_at, community, count(*) FILTER (position = 0) AS posts, count(*) FILTER (position > 0) AS comments
    FROM ({MESSAGES_SQL}) GROUP BY ALL
) USING (scan_at, community)
LEFT JOIN (
    SELECT scan_at, community, sum(mentions)::BIGINT AS mentions, count(DISTINCT ticker) AS tickers
    FROM ({MESSAGE_MENTIONS_SQL}) GROUP BY ALL
) USING (scan_at, community)
"""


def stream_scan_counts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Join posts with their comments as both arrive, and update the counts per scan and community."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.open(spark, output_root)
    forum.stream_scan_counts(
        *_read_forum_sources(inputs, lake, stream), lake, stream, scan
    ).awaitTermination()
    return lake.read(tables.SCAN_COUNTS).drop("date")


def _read_forum_sources(
    inputs: Inputs, lake: Lake, stream: StreamSettings
) -> list[DataFrame]:
    """Return the listing and thread streams, plus a snapshot of the lake's excluded words taken at stream startup."""
    page_streams = [
        inputs.stream(table, stream.files_per_batch)
        for table in ("forum_listings", "forum_threads")
    ]
    return [*page_streams, materialize(Lists(inputs, lake).skipped_words())]


LIST_MEMBERS_SQL = f"""
SELECT list_name, ticker, edit_id AS last_edit_id, edited_at AS last_edited_at FROM ({LIST_EVENTS_SQL})
QUALIFY op = 'add'
    AND row_number() OVER (PARTITION BY list_name, ticker ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
"""


def stream_list_edits(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update watchlist and ignore list membership as edits arrive."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.open(spark, output_root)
    edits_df = inputs.stream("list_edits", stream.files_per_batch)
    lists.stream_list_edits(edits_df, Lists(inputs, lake), stream).awaitTermination()
    return lake.read(tables.LIST_MEMBERS).drop("bucket")
