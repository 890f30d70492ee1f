"""Reports and dashboard views over the analytics tables."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickframe.operators import daily, indicators, reports
from tickframe.queries.analytics import DAILY_STATS_SQL, FEATURES_SQL, VOLATILITY_SQL
from tickframe.sources.analytics import Analytics, DateRange, open_analytics
from tickframe.sources.inputs import Inputs
from tickframe.sources.lists import open_watchlist
from tickframe.workspace import run_concurrently


def _load_watched_analytics(
    spark: SparkSession, data_dir: str, lake_root: str | None, symbol: str | None = None
) -> tuple[DataFrame, Analytics]:
    """Return the selected symbols (``symbol`` if given, otherwise the watchlist) and the analytics filtered to them."""
    analytics = open_analytics(spark, data_dir, lake_root)
    if symbol is not None:
        return spark.range(1).select(lit(symbol).alias("symbol")), analytics.of_symbols(
            symbol
        )
    watchlist_df = open_watchlist(Inputs(spark, data_dir), lake_root)
    return watchlist_df, analytics.of_symbols(watchlist_df)


def _load_latest_tables(spark: SparkSession, analytics: Analytics) -> list[DataFrame]:
    load_latest_features = partial(analytics.newest_features, 1)
    return run_concurrently(
        spark, analytics.daily_stats, load_latest_features, analytics.newest_volatility
    )


def recent_daily_stats(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    as_of: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Return daily statistics per symbol for ``as_of`` (default: the latest date) and the preceding ``days`` days."""
    analytics = open_analytics(spark, data_dir, lake_root)
    end_date = as_of or analytics.latest_day().last
    stats_df = analytics.daily_stats(
        DateRange(end_date and end_date - timedelta(days), end_date)
    )
    return stats_df.select("symbol", "date", "avg_price", "volatility", "total_volume")


LATEST_DAY_SUMMARY_SQL = f"""
SELECT symbol, date, avg_price, min_price, max_price, volatility, total_volume,
    row_number() OVER (ORDER BY round(avg_price, 9) DESC NULLS LAST, symbol)::INT AS price_rank
FROM (FROM ({DAILY_STATS_SQL}) QUALIFY date = max(date) OVER ())
"""


def latest_day_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return each symbol's statistics for the latest date, ranked by average price."""
    analytics = open_analytics(spark, data_dir, lake_root)
    return reports.day_summary(analytics.daily_stats(analytics.latest_day()))


MOST_VOLATILE_SQL = f"""
SELECT * EXCLUDE (volume_volatility),
    row_number() OVER (ORDER BY round(atr_approx, 9) DESC NULLS LAST, symbol)::INT AS atr_rank
FROM (FROM ({VOLATILITY_SQL}) QUALIFY date = max(date) OVER ())
"""


def most_volatile(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rank all symbols on the latest date by annualized volatility and by average true range."""
    analytics = open_analytics(spark, data_dir, lake_root)
    return reports.most_volatile(analytics.volatility(analytics.latest_day()))


CROSS_SYMBOL_COMPARISON_SQL = f"""
SELECT symbol, date, avg_price, volatility, annualized_volatility, volatility_rank
FROM ({LATEST_DAY_SUMMARY_SQL}) JOIN ({VOLATILITY_SQL}) USING (symbol, date)
"""


def cross_symbol_comparison(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join daily statistics with volatility metrics to compare symbols on the latest date."""
    analytics = open_analytics(spark, data_dir, lake_root)
    date_range = analytics.latest_day()
    return reports.cross_symbol_comparison(
        analytics.daily_stats(date_range), analytics.volatility(date_range)
    )


FEATURE_HISTORY_SQL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, quote_id DESC)::INT AS position,
    quote_id, quoted_at, price, ma_7d, ma_30d, price_momentum_7d, volatility_7d
FROM ({FEATURES_SQL}) SEMI JOIN watchlist USING (symbol) QUALIFY position <= 100
"""


def symbol_feature_history(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    symbol: str | None = None,
    count: int = 100,
) -> DataFrame:
    """Return the latest ``count`` feature rows for ``symbol`` (default: each watchlist symbol)."""
    _, analytics = _load_watched_analytics(spark, data_dir, lake_root, symbol)
    return reports.symbol_feature_history(analytics.newest_features(count), count)


MOMENTUM_TREND_SQL = f"""
SELECT symbol, quoted_at::DATE AS date, avg(price_momentum_7d) AS avg_momentum,
    max(price_momentum_7d) AS max_momentum, min(price_momentum_7d) AS min_momentum
FROM ({FEATURES_SQL}) SEMI JOIN watchlist USING (symbol) GROUP BY ALL
"""


def momentum_trend(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Return the daily average, maximum and minimum momentum for ``symbol`` (default: each watchlist symbol)."""
    _, analytics = _load_watched_analytics(spark, data_dir, lake_root, symbol)
    return reports.momentum_trend(analytics.features())


def price_ma_series(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, *, symbol: str
) -> DataFrame:
    """Return a symbol's full price and moving average history, numbered chronologically for charting."""
    features = (
        open_analytics(spark, data_dir, lake_root).of_symbols(symbol).feature_series()
    )
    return reports.price_ma_series(features).drop("symbol")


LATEST_STATS_SQL = (
    f"FROM ({DAILY_STATS_SQL}) QUALIFY date = max(date) OVER (PARTITION BY symbol)"
)
LATEST_VOLATILITY_SQL = (
    f"FROM ({VOLATILITY_SQL}) QUALIFY date = max(date) OVER (PARTITION BY symbol)"
)

SYMBOL_DETAIL_SQL = f"""
SELECT symbol, stats.date AS stats_date, avg_price, min_price, max_price, total_volume, quoted_at AS features_at,
    ma_7d, ma_30d, price_momentum_7d, daily_volatility, annualized_volatility, atr_approx
FROM (SELECT DISTINCT symbol FROM watchlist)
LEFT JOIN ({LATEST_STATS_SQL}) stats USING (symbol)
LEFT JOIN (
    FROM ({FEATURES_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, quote_id DESC) = 1
) USING (symbol)
LEFT JOIN ({LATEST_VOLATILITY_SQL}) USING (symbol)
"""


def symbol_detail(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Return the latest statistics, features and volatility for ``symbol`` (default: each watchlist symbol)."""
    symbols_df, analytics = _load_watched_analytics(spark, data_dir, lake_root, symbol)
    return reports.symbol_detail(symbols_df, *_load_latest_tables(spark, analytics))


PORTFOLIO_OVERVIEW_SQL = f"""
SELECT symbol, row_number() OVER (ORDER BY list_position)::INT AS position, avg_price, total_volume, price_momentum_7d,
    CASE WHEN ma_7d <> 0 AND ma_30d <> 0 THEN if(ma_7d - ma_30d > 1e-9, 'Bullish', 'Bearish') END AS ma_signal,
    annualized_volatility,
    CASE WHEN stats_date IS NULL THEN NULL WHEN coalesce(annualized_volatility, 0) = 0 THEN 'High'
        WHEN annualized_volatility < 20 THEN 'Low' WHEN annualized_volatility < 40 THEN 'Medium' ELSE 'High' END AS risk
FROM ({SYMBOL_DETAIL_SQL})
JOIN (SELECT symbol, min(list_position) AS list_position FROM watchlist GROUP BY ALL) USING (symbol)
"""


def portfolio_overview(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    low_risk_below: float = 20.0,
    medium_risk_below: float = 40.0,
) -> DataFrame:
    """Return the latest price, volume, momentum, trend and risk label for each watchlist symbol."""
    watchlist_df, analytics = _load_watched_analytics(spark, data_dir, lake_root)
    return reports.portfolio_overview(
        watchlist_df,
        *_load_latest_tables(spark, analytics),
        low_risk_below,
        medium_risk_below,
    )


LATEST_ROWS_SQL = f"""
SELECT * FROM (
    SELECT 'daily_stats' AS table_name, row_number() OVER (ORDER BY date DESC, symbol)::INT AS position,
        symbol, date, avg_price AS value
    FROM ({DAILY_STATS_SQL})
    UNION ALL SELECT 'ml_features', row_number() OVER (ORDER BY quoted_at DESC, symbol, quote_id DESC)::INT,
        symbol, quoted_at::DATE, price_momentum_7d
    FROM ({FEATURES_SQL})
    UNION ALL SELECT 'volatility_metrics', row_number() OVER (ORDER BY date DESC, volatility_rank)::INT,
        symbol, date, annualized_volatility
    FROM ({VOLATILITY_SQL})
) WHERE position <= 10
"""


def newest_analytics_rows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, count: int = 10
) -> DataFrame:
    """Preview the latest rows of each analytics table as a sanity check after a rebuild."""
    analytics = open_analytics(spark, data_dir, lake_root)
    date_range = analytics.latest_days(count)
    features_df = analytics.newest_features(count)
    return reports.preview_latest_rows(
        analytics.daily_stats(date_range),
        features_df,
        analytics.volatility(date_range),
        count,
    )


RANGE_MOVERS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(abs(range_pct), 9) DESC, symbol)::INT AS position, symbol, date,
    avg_price AS price, range_pct AS change_pct, total_volume AS volume
FROM ({LATEST_STATS_SQL}) WHERE range_pct IS NOT NULL QUALIFY position <= 10
"""


def range_movers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, count: int = 10
) -> DataFrame:
    """Return the top movers for the digest, ranked by percentage price range on each symbol's latest date."""
    return reports.range_movers(
        open_analytics(spark, data_dir, lake_root).daily_stats(), count
    )


TREND_PERIODS_SQL = f"""
WITH trends AS (
    SELECT *, if(ma_7d - ma_30d > 1e-9, 'Bullish', 'Bearish') AS trend FROM ({FEATURES_SQL})
), turns AS (
    SELECT *, trend IS DISTINCT FROM lag(trend) OVER (PARTITION BY symbol ORDER BY quoted_at, quote_id) AS turned
    FROM trends
), spells AS (
    SELECT *, count(*) FILTER (turned) OVER (PARTITION BY symbol ORDER BY quoted_at, quote_id) AS spell_no FROM turns
)
SELECT symbol, spell_no, trend, min(quoted_at) AS started_at, max(quoted_at) AS ended_at,
    first(price ORDER BY quoted_at, quote_id) AS start_price, last(price ORDER BY quoted_at, quote_id) AS end_price,
    count(*) AS row_count
FROM spells GROUP BY ALL
"""


def trend_spells(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Segment each symbol's history into contiguous bullish and bearish periods."""
    return indicators.trend_periods(
        open_analytics(spark, data_dir, lake_root).feature_series()
    )


RISK_TRANSITIONS_SQL = f"""
WITH labeled AS (
    SELECT symbol, date, CASE WHEN coalesce(annualized_volatility, 0) = 0 THEN 'High'
        WHEN annualized_volatility < 0.20 THEN 'Low' WHEN annualized_volatility < 0.40 THEN 'Medium'
        ELSE 'High' END AS to_risk
    FROM ({VOLATILITY_SQL})
), pairs AS (
    SELECT *, lag(to_risk) OVER (PARTITION BY symbol ORDER BY date) AS from_risk FROM labeled
)
SELECT date, from_risk, to_risk, count(*) AS symbols,
    count(*) / sum(count(*)) OVER (PARTITION BY date, from_risk) AS share
FROM pairs WHERE from_risk IS NOT NULL GROUP BY date, from_risk, to_risk
"""


def risk_transitions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count risk label transitions per date to measure label stability."""
    return daily.risk_transitions(
        open_analytics(spark, data_dir, lake_root).volatility()
    )
