"""Jobs that rebuild, upsert and register the three analytics tables.

The tables cover the input quotes and any quotes ingested or backfilled into the same lake.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.functions.times import time_literal
from tickframe.operators.features import FEATURE_COLUMNS
from tickframe.plans import merge
from tickframe.plans.rebuild import (
    ANALYTICS_TABLES,
    describe_analytics,
    rebuild_analytics,
    register_analytics,
)
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake, Table, coalesce_small_files
from tickframe.sources.quotes import read_all_quotes
from tickframe.sources.tables import DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS

_PUBLISHED_FEATURES = (
    "quote_id",
    "symbol",
    "quoted_at",
    "price",
    "volume",
    *FEATURE_COLUMNS,
)


def _open_lake_and_quotes(
    spark: SparkSession, data_dir: str, output_root: str | None
) -> tuple[Lake, DataFrame]:
    """Return the lake and the union of the input quotes with its ingested and backfilled quotes."""
    lake = Lake.open(spark, output_root)
    return lake, read_all_quotes(Inputs(spark, data_dir), lake)


DAILY_STATS_SQL = """
SELECT symbol, quoted_at::DATE AS date, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    stddev_samp(price) AS volatility, sum(volume)::BIGINT AS total_volume, count(*) AS data_points,
    max_price - min_price AS daily_range, daily_range / nullif(avg_price, 0) * 100 AS range_pct
FROM stock_quotes GROUP BY symbol, date
"""


def daily_stats_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the table of price and volume statistics per symbol and day."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    rebuild_analytics(lake, quotes, [DAILY_STATS.name])
    return lake.read(DAILY_STATS)


FEATURES_SQL = """
SELECT * FROM (
    SELECT quote_id, symbol, quoted_at, price, volume,
        lag(price) OVER series AS price_lag_1, lag(price, 7) OVER series AS price_lag_7,
        lag(volume) OVER series AS volume_lag_1,
        avg(price) OVER last_7 AS ma_7d, avg(price) OVER last_30 AS ma_30d,
        stddev_samp(price) OVER last_7 AS volatility_7d, stddev_samp(price) OVER last_30 AS volatility_30d,
        avg(volume) OVER last_7 AS volume_ma_7d, avg(volume) OVER last_30 AS volume_ma_30d,
        (price - price_lag_7) / nullif(price_lag_7, 0) * 100 AS price_momentum_7d, price - price_lag_1 AS price_change
    FROM stock_quotes
    WINDOW series AS (PARTITION BY symbol ORDER BY quoted_at, quote_id),
        last_7 AS (PARTITION BY symbol ORDER BY quoted_at, quote_id ROWS 6 PRECEDING),
        last_30 AS (PARTITION BY symbol ORDER BY quoted_at, quote_id ROWS 29 PRECEDING)
) WHERE COLUMNS(*) IS NOT NULL
"""


def ml_features_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    feature_layout: str = "symbol",
) -> DataFrame:
    """Rebuild the feature table: lags, moving averages, rolling volatility and momentum per quote."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    rebuild_analytics(lake, quotes, [ML_FEATURES.name], feature_layout)
    features = lake.read(ML_FEATURES).select(*_PUBLISHED_FEATURES)
    return coalesce_small_files(features) if feature_layout == "symbol" else features


LOG_RETURNS_SQL = """
SELECT *, CASE WHEN price > 0 AND previous_price > 0 THEN ln(price / previous_price) END AS log_return FROM (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY quoted_at, quote_id) AS previous_price FROM stock_quotes
)
"""

VOLATILITY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY date ORDER BY round(annualized_volatility, 9) DESC NULLS LAST, symbol)::INT
    AS volatility_rank
FROM (
    SELECT symbol, quoted_at::DATE AS date, stddev_samp(log_return) AS daily_volatility,
        daily_volatility * sqrt(252) AS annualized_volatility,
        (max(high) - min(low)) / nullif(avg(price), 0) * 100 AS intraday_range_pct,
        avg(greatest(high - low, abs(high - previous_close), abs(low - previous_close))) AS atr_approx,
        stddev_samp(volume) AS volume_volatility,
        count(*) FILTER (abs(round((price - previous_close) / nullif(previous_close, 0) * 100, 4)) > 1)
            AS large_moves_count
    FROM ({LOG_RETURNS_SQL}) GROUP BY symbol, date
)
"""


def volatility_metrics_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the table of daily volatility, trading range and activity, with a rank per date."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    rebuild_analytics(lake, quotes, [VOLATILITY_METRICS.name])
    return lake.read(VOLATILITY_METRICS)


ANALYTICS_KEYS_SQL = f"""
SELECT 'daily_stats' AS table_name, symbol, date FROM ({DAILY_STATS_SQL})
UNION ALL SELECT 'ml_features', symbol, quoted_at::DATE FROM ({FEATURES_SQL})
UNION ALL SELECT 'volatility_metrics', symbol, date FROM ({VOLATILITY_SQL})
"""

TABLE_FRESHNESS_SQL = f"""
SELECT table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count, max(date) AS latest_date
FROM ({ANALYTICS_KEYS_SQL}) GROUP BY ALL
"""


def analytics_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    tables: Sequence[str] = ANALYTICS_TABLES,
    feature_layout: str | None = None,
) -> DataFrame:
    """Rebuild the given analytics tables (all by default) and report each stored table's size and freshness."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    rebuild_analytics(lake, quotes, tables, feature_layout)
    return describe_analytics(lake)


PARTITION_COUNTS_SQL = f"""
SELECT table_name, if(table_name = 'ml_features', symbol, date::VARCHAR) AS partition_value, count(*) AS row_count
FROM ({ANALYTICS_KEYS_SQL}) GROUP BY ALL
"""


def catalog_register_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    database: str = "analytics",
    feature_layout: str = "symbol",
) -> DataFrame:
    """Rebuild the analytics tables, register them as external tables and count the rows visible in the catalog."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    rebuild_analytics(lake, quotes, feature_layout=feature_layout)
    return register_analytics(lake, database, repoint=True)


def _processed_since(since: datetime) -> Column:
    """Match quotes processed at or after ``since``. Backfilled quotes with a null ``processed_at`` count as old."""
    return (col("processed_at") >= time_literal(since)).eqNullSafe(True)


def _upsert_table(
    lake: Lake,
    table: Table,
    merge_fn: Callable[[Lake, DataFrame, Column], None],
    quotes: DataFrame,
    since: datetime,
) -> DataFrame:
    """Merge quotes processed at or after ``since``, first bootstrapping a missing table from the earlier quotes."""
    if not lake.is_complete(table):
        rebuild_analytics(
            lake,
            quotes.where(~_processed_since(since)),
            [table.name],
            feature_layout="date",
        )
    merge_fn(lake, quotes, _processed_since(since))
    return lake.read(table)


def daily_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    since: datetime,
) -> DataFrame:
    """Upsert daily statistics for quotes processed at or after ``since`` and label each row with its merge action."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    stats = _upsert_table(lake, DAILY_STATS, merge.merge_daily_stats, quotes, since)
    return merge.with_merge_actions(stats, quotes, _processed_since(since))


def ml_features_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    since: datetime,
) -> DataFrame:
    """Upsert features for quotes processed at or after ``since``. The table must be partitioned by date."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    features = _upsert_table(lake, ML_FEATURES, merge.merge_features, quotes, since)
    return features.select(*_PUBLISHED_FEATURES)


def volatility_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    since: datetime,
) -> DataFrame:
    """Upsert volatility metrics for quotes processed at or after ``since`` and update the ranks."""
    lake, quotes = _open_lake_and_quotes(spark, data_dir, output_root)
    return _upsert_table(
        lake, VOLATILITY_METRICS, merge.merge_volatility, quotes, since
    )
