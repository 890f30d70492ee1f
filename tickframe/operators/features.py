"""Lags, moving averages, rolling volatility and momentum per quote.

The suffixes ``7d`` and ``30d`` count quotes, not days. They are days only if a symbol is polled once a day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lag, stddev_samp

from tickframe.functions.numbers import percent_change
from tickframe.functions.times import date_of
from tickframe.operators.quotes import (
    latest_n_per_symbol,
    filter_symbols,
    quote_order_columns,
    quote_series,
)
from tickframe.operators.series import Series, WindowColumns
from tickframe.workspace import materialize_with_metric

SHORT_ROWS = 7
LONG_ROWS = 30
LOOKBACK_ROWS = LONG_ROWS - 1

FEATURE_COLUMNS = (
    "price_lag_1",
    "price_lag_7",
    "volume_lag_1",
    "ma_7d",
    "ma_30d",
    "volatility_7d",
    "volatility_30d",
    "volume_ma_7d",
    "volume_ma_30d",
    "price_momentum_7d",
    "price_change",
)
TREND_COLUMNS = ("price", "ma_7d", "ma_30d", "price_momentum_7d", "volatility_7d")

_BUFFER_ROWS = 12


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a window frame covering the current row and up to ``num_rows - 1`` preceding rows."""
    return window.rowsBetween(1 - num_rows, 0)


def lag_features(window: WindowSpec) -> dict[str, Column]:
    return {
        "price_lag_1": lag("price", 1).over(window),
        "price_lag_7": lag("price", SHORT_ROWS).over(window),
        "volume_lag_1": lag("volume", 1).over(window),
    }


def moving_averages(window: WindowSpec) -> dict[str, Column]:
    short_window = trailing_window(window, SHORT_ROWS)
    long_window = trailing_window(window, LONG_ROWS)
    return {
        "ma_7d": avg("price").over(short_window),
        "ma_30d": avg("price").over(long_window),
        "volume_ma_7d": avg("volume").over(short_window),
        "volume_ma_30d": avg("volume").over(long_window),
    }


def rolling_volatility(window: WindowSpec) -> dict[str, Column]:
    """Return rolling sample standard deviations of the price, in price units."""
    return {
        "volatility_7d": stddev_samp("price").over(trailing_window(window, SHORT_ROWS)),
        "volatility_30d": stddev_samp("price").over(trailing_window(window, LONG_ROWS)),
    }


def momentum() -> dict[str, Column]:
    return {
        "price_momentum_7d": percent_change(col("price"), col("price_lag_7")),
        "price_change": col("price") - col("price_lag_1"),
    }


def with_features(quotes: Series, *extra_columns: WindowColumns) -> Series:
    """Add ``date``, all features and any ``extra_columns`` over the same window, using one shuffle and one sort."""
    windowed = quotes.rolling(
        lag_features,
        moving_averages,
        rolling_volatility,
        *extra_columns,
        before=LOOKBACK_ROWS
    )
    return windowed.with_columns({**momentum(), "date": date_of("quoted_at")})


def has_all_features() -> Column:
    """Return a predicate that is true when every feature is non-null.

    Volume is never null, so these two checks imply the rest. Checking only these lets Spark prune unused features.
    """
    return col("price_change").isNotNull() & col("price_momentum_7d").isNotNull()


def feature_series(quotes: DataFrame) -> Series:
    """Return the ordered series of quotes that have all features. This drops at least each symbol's first seven."""
    return with_features(quote_series(quotes)).where(has_all_features())


def ml_features(quotes: DataFrame) -> DataFrame:
    """Build the published feature table: all input columns plus the features."""
    return feature_series(quotes).to_frame()


def newest_features(quotes: DataFrame, num_rows: int) -> DataFrame:
    """Return the ``TREND_COLUMNS`` for a superset of each symbol's latest ``num_rows`` feature rows.

    Only the tail of each series is computed, regardless of its length. The few symbols whose tail has too many
    null prices to yield ``num_rows`` rows fall back to their full history.
    """
    order_columns = quote_order_columns(quotes)
    columns = ["symbol", *order_columns, "date", *TREND_COLUMNS]
    tail_rows = num_rows + _BUFFER_ROWS + LOOKBACK_ROWS
    tails = Series.of_bounded_groups(
        latest_n_per_symbol(quotes, tail_rows), ["symbol"], order_columns
    )
    symbol_window = Window.partitionBy("symbol")
    is_whole_series = F.max("position").over(symbol_window) < tail_rows
    has_full_lookback = col("is_whole_series") | (
        col("position") <= tail_rows - LOOKBACK_ROWS
    )
    is_tail_sufficient = col("is_whole_series") | (
        count_if(has_all_features()).over(symbol_window) >= num_rows
    )
    tail_features, fallback_row_count = materialize_with_metric(
        with_features(tails)
        .to_frame()
        .withColumn("is_whole_series", is_whole_series)
        .where(has_full_lookback)
        .select(
            *columns,
            has_all_features().alias("is_feature_row"),
            is_tail_sufficient.alias("is_settled")
        ),
        count_if(~col("is_settled")),
    )
    resolved = tail_features.where("is_settled AND is_feature_row").select(*columns)
    if not fallback_row_count:
        return resolved
    return resolved.union(
        ml_features(
            filter_symbols(quotes, tail_features.where("NOT is_settled"))
        ).select(*columns)
    )
