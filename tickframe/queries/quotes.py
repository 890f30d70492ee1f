"""Reports computed directly from stored quotes. Pass ``lake_root`` to include that lake's quotes and watchlist."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import daily, indicators, quotes, reports
from tickframe.queries.analytics import LOG_RETURNS_SQL
from tickframe.sources.inputs import Inputs
from tickframe.sources.lists import open_watchlist
from tickframe.sources.quotes import open_quotes

PRICE_ANOMALIES_SQL = """
SELECT quote_id, symbol, quoted_at, if(move > 0.30, 'high', 'medium') AS severity,
    round(move * 100, 2) AS change_percent, previous_close AS old_price, price AS new_price, 20::DOUBLE AS threshold
FROM (SELECT *, abs((price - previous_close) / nullif(previous_close, 0)) AS move FROM stock_quotes)
WHERE price > 0 AND move > 0.20
"""


def price_anomalies(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    medium: float = 0.20,
    high: float = 0.30,
) -> DataFrame:
    """Flag quotes that moved more than ``medium`` (a fraction) from the previous close and assign a severity."""
    anomalies = quotes.price_anomalies(
        open_quotes(Inputs(spark, data_dir), lake_root), medium, high
    )
    anomaly_columns = (
        "severity",
        "change_percent",
        "old_price",
        "new_price",
        "threshold",
    )
    return anomalies.select("quote_id", "symbol", "quoted_at", *anomaly_columns)


TRACKED_QUOTES_SQL = f"""
SELECT quote_id, symbol, quoted_at, price, volume FROM stock_quotes
WHERE symbol IN (SELECT symbol FROM watchlist) OR NOT EXISTS (FROM watchlist) AND symbol IN {quotes.DEFAULT_UNIVERSE}
"""


def tracked_quotes(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    symbols: str | None = None,
) -> DataFrame:
    """Filter quotes to the comma-separated ``symbols``, defaulting to the watchlist."""
    inputs = Inputs(spark, data_dir)
    tracked = quotes.restrict_to_universe(
        open_quotes(inputs, lake_root), open_watchlist(inputs, lake_root), symbols
    )
    return tracked.select("quote_id", "symbol", "quoted_at", "price", "volume")


LATEST_QUOTES_SQL = """
SELECT symbol, quote_id, quoted_at, price, volume, open_price, high, low, previous_close, net_change,
    (max(quoted_at::DATE) OVER () - quoted_at::DATE)::INT AS days_behind
FROM stock_quotes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, quote_id DESC) = 1
"""


def latest_quotes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the latest quote record for each symbol, with its staleness in days."""
    return quotes.latest_quotes(open_quotes(Inputs(spark, data_dir), lake_root))


SIGNED_MOVERS_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(change_pct) DESC, symbol)::INT AS position, * FROM (
    SELECT symbol, quoted_at, price,
        if(previous_close = 0, 0, round((price - previous_close) / previous_close * 100, 4)) AS change_pct, volume
    FROM ({LATEST_QUOTES_SQL}) WHERE price IS NOT NULL AND previous_close IS NOT NULL
) QUALIFY position <= 10
"""


def signed_movers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, count: int = 10
) -> DataFrame:
    """Return the top gainers and losers against the previous close, using each symbol's latest quote."""
    return reports.signed_movers(open_quotes(Inputs(spark, data_dir), lake_root), count)


COVERAGE_GAPS_SQL = """
WITH expected AS (
    SELECT day::DATE AS day, row_number() OVER (ORDER BY day) AS day_no
    FROM (SELECT unnest(generate_series(min(quoted_at::DATE), max(quoted_at::DATE), INTERVAL 1 DAY)) AS day
        FROM stock_quotes)
    WHERE isodow(day) <= 5
), missed AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run
    FROM (FROM (SELECT DISTINCT symbol FROM watchlist), expected)
    ANTI JOIN (SELECT symbol, quoted_at::DATE AS day FROM stock_quotes WHERE price IS NOT NULL) USING (symbol, day)
)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS missed_days,
    max(day) = (SELECT max(day) FROM expected) AS ongoing
FROM missed GROUP BY symbol, run
"""


def quote_coverage_gaps(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Find ranges of consecutive weekdays on which a watchlist symbol has no price, so they can be backfilled."""
    inputs = Inputs(spark, data_dir)
    return quotes.coverage_gaps(
        open_quotes(inputs, lake_root), open_watchlist(inputs, lake_root)
    )


QUOTE_QUALITY_SQL = """
SELECT quoted_at::DATE AS date, count(*) AS quotes, count(*) - count(DISTINCT (symbol, quoted_at)) AS repeats,
    count(DISTINCT (symbol, quoted_at)) FILTER (prices > 1) AS conflicts, count(*) - count(price) AS unpriced,
    count(*) FILTER (processed_at::DATE > quoted_at::DATE) AS stored_late,
    count(*) FILTER (low > 0 AND high > 0 AND (price < low OR price > high)) AS outside_range
FROM (SELECT *, count(DISTINCT price) OVER (PARTITION BY symbol, quoted_at) AS prices FROM stock_quotes) GROUP BY date
"""


def quote_quality_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count data quality issues that pass validation, per date: null prices, duplicates, conflicts and late quotes."""
    return quotes.quality_report(open_quotes(Inputs(spark, data_dir), lake_root))


DAILY_BARS_SQL = """
SELECT symbol, quoted_at::DATE AS date,
    first(price ORDER BY quoted_at, quote_id) FILTER (price IS NOT NULL) AS first_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY quoted_at, quote_id) FILTER (price IS NOT NULL) AS last_price, max(volume) AS shares_traded
FROM stock_quotes GROUP BY symbol, date
"""


def daily_bars(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return one OHLCV bar per symbol and day, with volume independent of the polling rate."""
    return daily.daily_bars(open_quotes(Inputs(spark, data_dir), lake_root))


QUOTE_RETURNS_SQL = (
    f"SELECT quote_id, symbol, quoted_at, price, log_return FROM ({LOG_RETURNS_SQL})"
)


def log_returns(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute each quote's log return, to trace daily volatility back to individual price moves."""
    returns = daily.with_log_returns(
        quotes.quote_series(open_quotes(Inputs(spark, data_dir), lake_root))
    ).to_frame()
    return returns.select("quote_id", "symbol", "quoted_at", "price", "log_return")


def relative_strength(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, period: int = 14
) -> DataFrame:
    """Compute the relative strength index (RSI, 0 to 100) over each symbol's full price series."""
    return indicators.relative_strength_index(
        open_quotes(Inputs(spark, data_dir), lake_root), period
    )


def approx_move_quantiles(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate daily quantiles of price moves, to help calibrate the anomaly and large-move thresholds."""
    return quotes.move_quantiles(open_quotes(Inputs(spark, data_dir), lake_root))
