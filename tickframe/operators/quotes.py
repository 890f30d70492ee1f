"""Filtering, ordering and data quality checks for stored quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lag,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tickframe.functions.numbers import percent_change, round_half_away
from tickframe.functions.times import (
    date_of,
    from_epoch_nanos,
    is_weekday,
    from_business_day_index,
    to_business_day_index,
)
from tickframe.operators.lookup import lookup_join
from tickframe.operators.ranking import latest_per_group, top_k
from tickframe.operators.series import Series

DEFAULT_UNIVERSE = ("ZQVA", "KWOJ", "VXUQ", "JYQO", "QZEL")
MEASURES = (
    "price",
    "volume",
    "open_price",
    "high",
    "low",
    "previous_close",
    "net_change",
)
MOVE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def quote_order_columns(quotes: DataFrame) -> list[str]:
    """Return the sort columns for a symbol's quotes.

    Each quote has only one of the three IDs, and nulls sort first. Timestamp ties therefore put backfilled quotes
    first, then historical quotes, then quotes ingested later.
    """
    return [
        column
        for column in ("quoted_at", "response_id", "quote_id", "legacy_id")
        if column in quotes.columns
    ]


def quote_series(quotes: DataFrame) -> Series:
    """Build a ``Series`` of quotes or feature rows, grouped by symbol and ordered by time."""
    return Series.of(quotes, ["symbol"], quote_order_columns(quotes))


def latest_n_per_symbol(quotes: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` rows per symbol, with the most recent at ``position`` 1."""
    return top_k(
        quotes,
        n,
        [desc(column) for column in quote_order_columns(quotes)],
        per=["symbol"],
    )


def with_lookback(quotes: DataFrame, since: Column, lookback_rows: int) -> Series:
    """Return the rows at or after ``since``, plus the preceding ``lookback_rows`` rows per symbol.

    This is all the input an incremental rolling calculation needs. The result is materialized so that skew detection
    and segmentation don't rescan the older history.
    """
    lookback = latest_n_per_symbol(
        quotes.where(col("quoted_at") < since), lookback_rows
    ).drop("position")
    recent = quotes.where(col("quoted_at") >= since)
    return Series.of_stored(
        recent.unionByName(lookback), ["symbol"], quote_order_columns(quotes)
    )


def filter_priced(quotes: DataFrame) -> DataFrame:
    return quotes.where(col("price") > 0)


def change_from_close() -> Column:
    """Return the signed percent change from the previous close to 4 decimal places, or 0 if that close is 0."""
    change = round_half_away(percent_change(col("price"), col("previous_close")), 4)
    return when((col("previous_close") == 0) & col("price").isNotNull(), 0.0).otherwise(
        change
    )


def join_symbol_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` (one row per symbol) without sending all rows of a skewed symbol to one task."""
    salt_columns = [
        column for column in (*quote_order_columns(df), "date") if column in df.columns
    ]
    return lookup_join(df, attributes, ["symbol"], salt_columns or df.columns)


def filter_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose symbol appears in ``symbols``."""
    return join_symbol_attributes(df, symbols.select("symbol").distinct())


def restrict_to_universe(
    quotes: DataFrame, watchlist: DataFrame, symbols: str | None = None
) -> DataFrame:
    """Filter to the comma-separated ``symbols``, falling back to the watchlist and then the default universe."""
    if symbols:
        return quotes.where(
            col("symbol").isin(
                [name.strip() for name in symbols.split(",") if name.strip()]
            )
        )
    if watchlist.isEmpty():
        return quotes.where(col("symbol").isin(*DEFAULT_UNIVERSE))
    return filter_symbols(quotes, watchlist)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per symbol and the number of days it lags the latest quote overall."""
    max_date = quotes.agg(F.max("quoted_at").cast("date")).scalar()
    latest = latest_per_group(
        quotes,
        ["symbol"],
        quote_order_columns(quotes),
        ["quote_id", "quoted_at", *MEASURES],
    )
    return latest.withColumn("days_behind", datediff(max_date, date_of("quoted_at")))


def price_anomalies(
    quotes: DataFrame, medium_threshold: float = 0.20, high_threshold: float = 0.30
) -> DataFrame:
    """Return quotes that moved more than ``medium_threshold`` (a fraction) from the previous close, with a severity."""
    abs_change = F.abs(
        try_divide(col("price") - col("previous_close"), "previous_close")
    )
    anomaly_columns = {
        "severity": when(abs_change > high_threshold, "high").otherwise("medium"),
        "change_percent": round_half_away(abs_change * 100, 2),
        "old_price": col("previous_close"),
        "new_price": col("price"),
        "threshold": lit(medium_threshold * 100),
    }
    return (
        filter_priced(quotes)
        .where(abs_change > medium_threshold)
        .withColumns(anomaly_columns)
    )


def move_quantiles(quotes: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate daily quantiles of percent change from the previous close, with relative rank error ``1 / accuracy``."""
    change_pct = percent_change(col("price"), col("previous_close"))
    approx_quantiles = percentile_approx(
        change_pct, list(MOVE_QUANTILES.values()), accuracy
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(MOVE_QUANTILES)
    ]
    return (
        filter_priced(quotes)
        .where(col("previous_close") != 0)
        .groupBy(date_of("quoted_at").alias("date"))
        .agg(count("*").alias("quote_count"), approx_quantiles.alias("quantiles"))
        .select("date", "quote_count", *quantile_columns)
    )


def coverage_gaps(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find runs of weekdays on which a watchlist symbol has no price, within the date range of ``quotes``.

    Gaps are derived from adjacent covered days, which avoids cross joining symbols with a calendar.
    """
    first_date, last_date = quotes.agg(
        F.min(date_of("quoted_at")), F.max(date_of("quoted_at"))
    ).first()
    start_index = to_business_day_index(lit(first_date).cast("date"))
    end_index = to_business_day_index(date_add(lit(last_date).cast("date"), 1))
    covered_days = (
        quotes.where(col("price").isNotNull() & is_weekday(date_of("quoted_at")))
        .select("symbol", to_business_day_index(date_of("quoted_at")).alias("day"))
        .distinct()
    )
    # A sentinel day after the range closes each symbol's trailing gap, or its only gap if it was never quoted.
    days = filter_symbols(covered_days, watchlist).union(
        watchlist.select("symbol", end_index).distinct()
    )
    day, gap_start = col("day"), col("gap_start")
    expected_day = lag("day").over(Window.partitionBy("symbol").orderBy("day")) + 1
    return (
        days.withColumn("gap_start", coalesce(expected_day, start_index))
        .where(day > gap_start)
        .select(
            "symbol",
            from_business_day_index(gap_start).alias("first_day"),
            from_business_day_index(day - 1).alias("last_day"),
            (day - gap_start).cast("int").alias("missed_days"),
            (day == end_index).alias("ongoing"),
        )
    )


def quality_report(quotes: DataFrame) -> DataFrame:
    """Count the quotes per date that are unpriced, duplicated, conflicting, late or outside their low-high range."""
    price = col("price")
    has_range = (col("low") > 0) & (col("high") > 0)
    violations = {
        "unpriced": price.isNull(),
        "stored_late": date_of("processed_at") > date_of("quoted_at"),
        "outside_range": has_range & ~price.between(col("low"), col("high")),
    }
    counts_by_key = quotes.groupBy("symbol", "quoted_at").agg(
        count("*").alias("copies"),
        (F.min(price) != F.max(price)).alias("disagree"),
        *[count_if(condition).alias(name) for name, condition in violations.items()],
    )
    return counts_by_key.groupBy(date_of("quoted_at").alias("date")).agg(
        F.sum("copies").alias("quotes"),
        F.sum(col("copies") - 1).alias("repeats"),
        count_if("disagree").alias("conflicts"),
        *[F.sum(name).alias(name) for name in violations],
    )


def normalize_timestamps(legacy_quotes: DataFrame) -> DataFrame:
    """Replace each epoch-nanosecond ``NAME_ns`` column with a ``NAME_at`` timestamp, floored to the microsecond."""
    columns = [
        (
            from_epoch_nanos(col(name)).alias(name.removesuffix("_ns") + "_at")
            if name.endswith("_ns")
            else name
        )
        for name in legacy_quotes.columns
    ]
    return legacy_quotes.select(*columns)
