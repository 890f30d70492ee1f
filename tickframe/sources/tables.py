"""Definitions of the lake tables written by the jobs."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tickframe.sources import schemas
from tickframe.sources.lake import Table
from tickframe.sources.schemas import QUOTE_MEASURES, QUOTE_RESPONSES, STOCK_QUOTES

BY_DATE = ("date",)


def compute_bucket(num_buckets: int, *key_columns: str) -> Column:
    """Return the key's hash bucket, used to partition undated tables so small upserts avoid a full rewrite."""
    return pmod(F.hash(*key_columns), num_buckets)


# Ingestion tables. Dates and hours refer to processing time.

RAW_QUOTES = Table(
    "raw/quotes",
    f"""response_id bigint, symbol string, quoted_at timestamp_ntz, {QUOTE_MEASURES},
    change_percent string, source string, date date, hour string""",
    ("date", "hour"),
    "json",
)
PROCESSED_QUOTES = Table(
    "processed/quotes",
    f"""response_id bigint, symbol string, quoted_at timestamp_ntz, {QUOTE_MEASURES},
    price_change_pct double, ingestion_date date, ingestion_hour bigint, day_of_week string, writer_version string,
    processed_at timestamp_ntz, quote_id bigint, year int, month int, day int""",
    ("year", "month", "day"),
)
MIGRATED_QUOTES = Table(
    "processed/migrated_quotes",
    f"quote_id bigint, symbol string, quoted_at timestamp_ntz, {QUOTE_MEASURES}, processed_at timestamp_ntz",
    rebalance=False,
)
# Backfilled legacy quotes, partitioned by quote date. Their IDs are unrelated to those in the quote history.
BACKFILLED_QUOTES = Table(
    "processed/backfilled_quotes",
    f"""legacy_id bigint, symbol string, quoted_at timestamp_ntz, {QUOTE_MEASURES},
    processed_at timestamp_ntz, date date""",
    BY_DATE,
)
RESPONSE_OUTCOMES = Table(
    "reports/response_outcomes",
    "response_id bigint, run_id string, symbol string, fetched_at timestamp_ntz, outcome string, date date",
    BY_DATE,
)
QUARANTINE = Table(
    "quarantine/responses", f"{QUOTE_RESPONSES}, outcome string, date date", BY_DATE
)
PRICE_ALERTS = Table(
    "alerts/price_anomalies",
    """response_id bigint, symbol string, fetched_at timestamp_ntz, severity string, change_percent double,
    old_price double, new_price double, threshold double, date date""",
    BY_DATE,
)
INGEST_RUNS = Table(
    "reports/ingest_runs",
    """run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, attempted bigint, succeeded bigint,
    failed bigint, success_pct double, failures array<string>, records_written bigint, date date""",
    BY_DATE,
)

# Analytics tables. Dates refer to the quote's event time.

DAILY_STATS = Table(
    "analytics/daily_stats",
    """symbol string, date date, avg_price double, min_price double, max_price double, volatility double,
    total_volume bigint, data_points bigint, daily_range double, range_pct double""",
    BY_DATE,
)
ML_FEATURES = Table(
    "analytics/ml_features",
    f"""{STOCK_QUOTES}, response_id bigint, legacy_id bigint, date date, price_lag_1 double, price_lag_7 double,
    volume_lag_1 bigint, ma_7d double, ma_30d double, volatility_7d double, volatility_30d double, volume_ma_7d double,
    volume_ma_30d double, price_momentum_7d double, price_change double""",
    ("symbol",),
    rebalance=False,
    small_partitions=True,
)
# The same table partitioned by date instead of symbol. The layout is transparent to readers.
ML_FEATURES_BY_DATE = replace(
    ML_FEATURES, partition_by=BY_DATE, rebalance=True, small_partitions=False
)
FEATURE_LAYOUTS = {"symbol": ML_FEATURES, "date": ML_FEATURES_BY_DATE}
VOLATILITY_METRICS = Table(
    "analytics/volatility_metrics",
    """symbol string, date date, daily_volatility double, annualized_volatility double, intraday_range_pct double,
    atr_approx double, volume_volatility double, large_moves_count bigint, volatility_rank int""",
    BY_DATE,
    rebalance=False,
)
LATEST_QUOTES = Table(
    "analytics/latest_quotes",
    """symbol string, quote_id bigint, quoted_at timestamp_ntz, price double, volume bigint, previous_close double,
    quotes_seen bigint, bucket int""",
    ("bucket",),
)

# Signal and digest tables.

BUY_SIGNALS = Table(
    "signals/active",
    """symbol string, signal string, strength string, quoted_at timestamp_ntz, price double, ma_7d double,
    ma_30d double, momentum_7d double, volatility_7d double""",
    rebalance=False,
)
SIGNAL_HISTORY = Table(
    "signals/history",
    "quote_id bigint, signal string, symbol string, quoted_at timestamp_ntz, price double, strength string, date date",
    BY_DATE,
)
DIGEST = Table(
    "reports/digest",
    """section string, position int, symbol string, signal string, strength string, price double, change_pct double,
    mentions bigint, section_count bigint, date date""",
    BY_DATE,
)

# Forum tables.

TRENDING = Table(
    "forum/trending",
    """record string, scan_at timestamp_ntz, total_unique_tickers bigint,
    top_20 array<struct<position: int, ticker: string, mentions: bigint>>,
    community string, position int, ticker string, mentions bigint, scan_date date""",
    ("scan_date",),
    "json",
)
# Fingerprint of each scan's pages at its last run, so a scan is reprocessed only when its pages change.
COMPLETED_SCANS = Table(
    "forum/scans_done", "scan_at timestamp_ntz, fingerprint bigint", rebalance=False
)
POST_MENTIONS = Table(
    "forum/post_mentions",
    """community string, post_id string, ticker string, scan_at timestamp_ntz, created_at timestamp_ntz,
    mentions bigint, cashtags bigint, messages bigint, date date""",
    BY_DATE,
)
# The source scan of each post processed for POST_MENTIONS, including posts with no mentions.
POST_VERSIONS = Table(
    "forum/post_versions",
    "community string, post_id string, scan_at timestamp_ntz, date date",
    BY_DATE,
)
TRENDING_WINDOWS = Table(
    "forum/trending_windows",
    "window_start timestamp_ntz, ticker string, window_end timestamp_ntz, mentions bigint, position int, date date",
    BY_DATE,
)
SCAN_COUNTS = Table(
    "forum/scan_counts",
    """scan_at timestamp_ntz, community string, pages bigint, posts bigint, comments bigint, mentions bigint,
    tickers bigint, date date""",
    BY_DATE,
)

# Watchlist and ignore list tables.

WATCHLIST_ADDITIONS = Table(
    "lists/watchlist_additions",
    "scan_at timestamp_ntz, position int, ticker string, mentions bigint, source string, date date",
    BY_DATE,
    "json",
)
# All edits, including no-ops, which can take effect after a promotion or a late-arriving edit.
LIST_EDITS = Table("lists/edits", schemas.LIST_EDITS, ("list_name",))
LIST_HISTORY = Table(
    "lists/history",
    "edit_id bigint, ticker string, action string, edited_at timestamp_ntz, list_name string",
    ("list_name",),
    "json",
)
LIST_MEMBERS = Table(
    "lists/members",
    "list_name string, ticker string, last_edit_id bigint, last_edited_at timestamp_ntz, bucket int",
    ("bucket",),
)
