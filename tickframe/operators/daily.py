"""Statistics and volatility per symbol and day."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    first,
    greatest,
    lag,
    log,
    max_by,
    min_by,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickframe.functions.labels import risk_bucket
from tickframe.functions.numbers import descending_sort_key, sample_stddev
from tickframe.functions.times import date_of
from tickframe.operators.quotes import (
    change_from_close,
    quote_order_columns,
    quote_series,
)
from tickframe.operators.ranking import with_row_number
from tickframe.operators.series import Series, WindowColumns

TRADING_DAYS_PER_YEAR = 252
LARGE_MOVE_PCT = 1.0


def aggregate_by_symbol_day(quotes: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` by symbol and quote date."""
    return quotes.groupBy("symbol", date_of("quoted_at").alias("date")).agg(*measures)


def daily_stats(quotes: DataFrame) -> DataFrame:
    """Compute price and volume statistics per symbol and day.

    ``total_volume`` sums the day's snapshots, so it is overstated if the feed reports cumulative volume.
    """
    daily_range = F.max("price") - F.min("price")
    return aggregate_by_symbol_day(
        quotes,
        avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        sample_stddev("price").alias("volatility"),
        F.sum("volume").alias("total_volume"),
        F.count("*").alias("data_points"),
        daily_range.alias("daily_range"),
        (try_divide(daily_range, avg("price")) * 100).alias("range_pct"),
    )


def daily_moments(quotes: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates for ``daily_stats`` per symbol and day."""
    return aggregate_by_symbol_day(
        quotes,
        F.count("price").alias("prices"),
        avg("price").alias("avg_price"),
        (var_pop("price") * F.count("price")).alias("squares"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("volume").alias("total_volume"),
        F.count("*").alias("data_points"),
    )


def merge_moments(moments: DataFrame, *extra_measures: Column) -> DataFrame:
    """Merge ``daily_moments`` by symbol and day (Chan, Golub and LeVeque, 1979). Expects few rows per group."""
    count = col("prices")
    mean = col("avg_price")
    window = Window.partitionBy("symbol", "date")
    with_mean = moments.withColumn(
        "overall",
        try_divide(F.sum(count * mean).over(window), F.sum(count).over(window)),
    )
    return with_mean.groupBy("symbol", "date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("prices", "total_volume", "data_points")
        ),
        first("overall").alias("avg_price"),
        F.sum(col("squares") + count * (mean - col("overall")) ** 2).alias("squares"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        *extra_measures,
    )


def stats_from_moments(moments: DataFrame) -> DataFrame:
    """Derive the remaining ``daily_stats`` columns from the moments."""
    daily_range = col("max_price") - col("min_price")
    stddev = sqrt(try_divide(col("squares") * signum(daily_range), col("prices") - 1))
    range_pct = try_divide(daily_range, "avg_price") * 100
    return moments.withColumns(
        {"volatility": stddev, "daily_range": daily_range, "range_pct": range_pct}
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Build daily OHLCV bars per symbol from the polled quotes.

    The feed's volume is cumulative within a day, so daily volume is the maximum rather than the sum.
    """
    sort_key = when(col("price").isNotNull(), struct(*quote_order_columns(quotes)))
    return aggregate_by_symbol_day(
        quotes,
        min_by("price", sort_key).alias("first_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("last_price"),
        F.max("volume").alias("shares_traded"),
    )


def with_log_returns(quotes: Series, *extra_columns: WindowColumns) -> Series:
    """Add ``log_return`` relative to the previous quote, so a day's first return includes the overnight move.

    ``extra_columns`` are computed in the same pass and may look back one row.
    """
    price = col("price")
    prev_price = col("previous_price")
    lagged = quotes.rolling(
        lambda window: {"previous_price": lag("price").over(window)},
        *extra_columns,
        before=1,
    )
    return lagged.with_columns(
        {"log_return": when((price > 0) & (prev_price > 0), log(price / prev_price))}
    )


def realized_volatility(periods_per_year: int = TRADING_DAYS_PER_YEAR) -> list[Column]:
    """Return the raw and annualized standard deviation of log returns. Both are fractions, not percentages."""
    stddev = sample_stddev("log_return")
    annualized = stddev * math.sqrt(periods_per_year)
    return [stddev.alias("daily_volatility"), annualized.alias("annualized_volatility")]


def trading_range() -> list[Column]:
    """Return the high-low range as a percentage of the mean price, and the unsmoothed average true range (ATR)."""
    high = col("high")
    low = col("low")
    prev_close = col("previous_close")
    return [
        (try_divide(F.max(high) - F.min(low), avg("price")) * 100).alias(
            "intraday_range_pct"
        ),
        avg(
            greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
        ).alias("atr_approx"),
    ]


def trading_activity(large_move_pct: float = LARGE_MOVE_PCT) -> list[Column]:
    """Return the standard deviation of volume and the count of quotes with a large move from the previous close."""
    return [
        sample_stddev("volume").alias("volume_volatility"),
        count_if(F.abs(change_from_close()) > large_move_pct).alias(
            "large_moves_count"
        ),
    ]


def volatility_measures() -> list[Column]:
    return [*realized_volatility(), *trading_range(), *trading_activity()]


def daily_volatility(quotes: Series) -> DataFrame:
    """Compute unranked volatility, range and activity metrics per symbol and day."""
    return aggregate_by_symbol_day(
        with_log_returns(quotes).to_frame(), *volatility_measures()
    )


def most_volatile_first() -> list[Column | str]:
    return [descending_sort_key(col("annualized_volatility")), "symbol"]


def volatility_rank(volatility: DataFrame) -> DataFrame:
    """Rank symbols within each date by descending volatility."""
    return with_row_number(
        volatility.drop("volatility_rank"),
        most_volatile_first(),
        per=["date"],
        name="volatility_rank",
    )


def volatility_metrics(quotes: DataFrame) -> DataFrame:
    """Build the published volatility table."""
    return volatility_rank(daily_volatility(quote_series(quotes)))


def risk_transitions(
    volatility: DataFrame, low: float = 0.20, high: float = 0.40
) -> DataFrame:
    """Count symbols per date and risk label transition, relative to each symbol's previous day with quotes."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    return (
        volatility.withColumn(
            "to_risk", risk_bucket(col("annualized_volatility"), low, high)
        )
        .withColumn("from_risk", lag("to_risk").over(symbol_window))
        .where(col("from_risk").isNotNull())
        .groupBy("date", "from_risk", "to_risk")
        .agg(F.count("*").alias("symbols"))
        .withColumn(
            "share",
            col("symbols")
            / F.sum("symbols").over(Window.partitionBy("date", "from_risk")),
        )
    )
