"""Commands with date, symbol, profile and community options preset for the March 2025 sample data.

Results are deterministic regardless of the run date, which suits demos and regression tests. The commands with
the same names in ``tickframe.queries`` take these values as options, without sample-specific defaults.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.queries import (
    analytics,
    models,
    quotes,
    reports,
    runs,
    signals,
    trending,
)

REPORT_DAY = date(2025, 3, 28)
SECOND_LOAD_AT = datetime(2025, 3, 21, 12)
TRAINING_CUTOFF = date(2025, 3, 17)
BUSIEST_SYMBOL = "ZQVA"
PROFILE = "careful"
MAIN_COMMUNITIES = ("quillpit", "marrowfund", "oddlotlane")

RECENT_DAILY_STATS_SQL = f"""
SELECT symbol, date, avg_price, volatility, total_volume FROM ({analytics.DAILY_STATS_SQL})
WHERE date BETWEEN DATE '{REPORT_DAY}' - 7 AND DATE '{REPORT_DAY}'
"""


def recent_daily_stats(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, **options
) -> DataFrame:
    return reports.recent_daily_stats(
        spark, data_dir, lake_root, **{"as_of": REPORT_DAY} | options
    )


PRICE_MA_SERIES_SQL = f"""
SELECT quote_id, row_number() OVER (ORDER BY quoted_at, quote_id) AS position, quoted_at, price, ma_7d, ma_30d
FROM ({analytics.FEATURES_SQL}) WHERE symbol = '{BUSIEST_SYMBOL}'
"""


def price_ma_series(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, **options
) -> DataFrame:
    return reports.price_ma_series(
        spark, data_dir, lake_root, **{"symbol": BUSIEST_SYMBOL} | options
    )


MENTION_MATRIX_SQL = f"""
WITH leaders AS MATERIALIZED ({trending.SNAPSHOT_ROWS_SQL}),
cells AS MATERIALIZED ({trending.COMMUNITY_TOP_TICKERS_SQL})
SELECT scan_date, ticker, leaders.position, leaders.mentions AS total,
    ticker IN (SELECT symbol FROM watchlist) AS in_watchlist,
    coalesce(max(cells.mentions) FILTER (community = 'quillpit'), 0) AS quillpit,
    coalesce(max(cells.mentions) FILTER (community = 'marrowfund'), 0) AS marrowfund,
    coalesce(max(cells.mentions) FILTER (community = 'oddlotlane'), 0) AS oddlotlane
FROM leaders LEFT JOIN cells USING (scan_at, ticker)
WHERE in_top_20 GROUP BY scan_date, ticker, leaders.position, leaders.mentions
"""


def mention_matrix(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, **options
) -> DataFrame:
    return trending.mention_matrix(
        spark, data_dir, lake_root, **{"communities": MAIN_COMMUNITIES} | options
    )


MERGED_DAILY_STATS_SQL = f"""
SELECT * FROM ({analytics.DAILY_STATS_SQL}) JOIN (
    SELECT symbol, quoted_at::DATE AS date,
        CASE WHEN min(processed_at) >= '{SECOND_LOAD_AT}' THEN 'inserted'
            WHEN max(processed_at) >= '{SECOND_LOAD_AT}' THEN 'updated' ELSE 'unchanged' END AS merge_action
    FROM stock_quotes GROUP BY symbol, date
) USING (symbol, date)
"""


def daily_stats_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None, **options
) -> DataFrame:
    return analytics.daily_stats_upsert(
        spark, data_dir, output_root, **{"since": SECOND_LOAD_AT} | options
    )


def ml_features_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None, **options
) -> DataFrame:
    return analytics.ml_features_upsert(
        spark, data_dir, output_root, **{"since": SECOND_LOAD_AT} | options
    )


def volatility_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None, **options
) -> DataFrame:
    return analytics.volatility_upsert(
        spark, data_dir, output_root, **{"since": SECOND_LOAD_AT} | options
    )


def next_move_classifier(
    spark: SparkSession, data_dir: str, output_root: str | None = None, **options
) -> DataFrame:
    return models.next_move_classifier(
        spark, data_dir, output_root, **{"cutoff": TRAINING_CUTOFF} | options
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, output_root: str | None = None, **options
) -> DataFrame:
    return models.volatility_forecast(
        spark, data_dir, output_root, **{"cutoff": TRAINING_CUTOFF} | options
    )


LIVE_PORTFOLIO_SQL = f"""
{runs.WITH_INGESTED_QUOTES_CTE}, {trending.TIMELINE_SQL}, watchlist AS (SELECT list_position, symbol FROM members)
SELECT symbol, position, source, quoted_at, price,
    if(previous_close = 0, 0 * price, round((price - previous_close) / previous_close * 100, 4)) AS change_pct,
    coalesce(missed, 0)::BIGINT AS missed_days, avg_price, ma_signal, annualized_volatility, risk,
    coalesce(raised, []) AS signals
FROM members JOIN ({reports.PORTFOLIO_OVERVIEW_SQL}) USING (symbol)
LEFT JOIN ({quotes.LATEST_QUOTES_SQL}) USING (symbol)
LEFT JOIN (SELECT symbol, sum(missed_days) AS missed FROM ({quotes.COVERAGE_GAPS_SQL}) GROUP BY symbol) USING (symbol)
LEFT JOIN (
    SELECT symbol, list(signal ORDER BY signal) AS raised FROM ({signals.SIGNALS_BY_PROFILE_SQL})
    WHERE profile_name = '{PROFILE}' GROUP BY symbol
) USING (symbol)
"""


def live_portfolio_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None, **options
) -> DataFrame:
    return runs.live_portfolio_job(
        spark, data_dir, output_root, **{"profile": PROFILE} | options
    )
