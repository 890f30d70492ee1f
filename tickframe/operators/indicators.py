"""Technical indicators computed over a symbol's full history."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tickframe.functions.labels import ma_trend
from tickframe.operators.quotes import filter_priced, quote_series
from tickframe.operators.series import Series

# Smoothing weights below this are negligible at double precision.
_MIN_WEIGHT = 1e-64
_MOVEMENT_EPSILON = 1e-12


def trend_periods(features: Series) -> DataFrame:
    """Return one row per run of a symbol's consecutive feature rows with the same trend."""
    sort_key = struct(*features.order)
    is_period_start = ~col("trend").eqNullSafe(col("previous_trend"))
    return (
        features.with_columns(
            {"trend": coalesce(ma_trend(col("ma_7d"), col("ma_30d")), lit("Bearish"))}
        )
        .rolling(lambda window: {"previous_trend": lag("trend").over(window)}, before=1)
        .running_total("spell_no", is_period_start.cast("long"))
        .to_frame()
        .groupBy("symbol", "spell_no", "trend")
        .agg(
            F.min("quoted_at").alias("started_at"),
            F.max("quoted_at").alias("ended_at"),
            min_by("price", sort_key).alias("start_price"),
            max_by("price", sort_key).alias("end_price"),
            count("*").alias("row_count"),
        )
    )


def relative_strength_index(quotes: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) for each priced quote with at least ``period`` earlier ones.

    The recursive smoothing unrolls to a running sum of price changes with geometrically increasing weights.
    These would overflow on a long series, so the sum is computed in blocks with weights relative to the block. Each
    block also includes every earlier row whose weight is not yet negligible.
    """
    decay = (period - 1) / period
    lookback_rows = math.ceil(math.log(_MIN_WEIGHT) / math.log(decay))
    block_rows = 4 * lookback_rows
    quote_no = col("quote_no")
    change = col("change")
    primary_block = floor(quote_no / block_rows)
    # Weight the first ``period`` changes equally to seed the smoothing with their simple average.
    age = (col("block") + 0.5) * block_rows - greatest(quote_no, lit(period + 1))
    running_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("quote_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def smooth(delta: Column) -> Column:
        return (
            F.sum(greatest(delta, lit(0.0)) * col("weight")).over(running_window)
            / col("weight")
            / period
        )

    movement = col("gain") + col("loss")
    rsi = when(movement < _MOVEMENT_EPSILON, 50.0).otherwise(
        col("gain") / movement * 100
    )
    return (
        quote_series(filter_priced(quotes))
        .rolling(
            lambda window: {"change": col("price") - lag("price").over(window)},
            before=1,
        )
        .numbered("quote_no")
        .to_frame()
        .withColumn(
            "block",
            explode(
                sequence(primary_block, floor((quote_no + lookback_rows) / block_rows))
            ),
        )
        .withColumn("weight", exp(age * math.log(decay)))
        .withColumns({"gain": smooth(change), "loss": smooth(-change)})
        .where((col("block") == primary_block) & (quote_no > period))
        .select("quote_id", "symbol", "quoted_at", rsi.alias("rsi"))
    )
