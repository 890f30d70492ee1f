"""Approximate aggregations over forum mentions, using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_date,
)

from tickframe.functions.times import date_of


def estimate_distinct_tickers(
    mentions: DataFrame, days: int = 7, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct tickers per community and date, for that day and over the trailing ``days``.

    The trailing count merges the daily HyperLogLog sketches. 14 bits give a standard error of 0.8%.
    """
    trailing_window = (
        Window.partitionBy("community")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        mentions.groupBy("community", date_of("created_at").alias("date"))
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_sketch_agg("ticker", precision_bits).alias("sketch"),
        )
        .withColumn("tickers_day", hll_sketch_estimate("sketch"))
        .withColumn(
            "tickers_week",
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)),
        )
        .drop("sketch")
    )


def find_frequent_tickers(mentions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all tickers with at least ``min_share`` of a day's mentions, and none with less than half that share.

    A frequent-items sketch with n counters has a maximum error of 3.5 / n of the total. It is sized to keep the
    error within a quarter of ``min_share``, and the threshold is set midway between the two shares.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    top_tickers = call_function(
        "approx_top_k", "ticker", lit(math.ceil(2 / min_share)), lit(num_counters)
    )
    exploded_mentions = explode(array_repeat("ticker", col("mentions").cast("int")))
    return (
        mentions.select(
            date_of("created_at").alias("date"), exploded_mentions.alias("ticker")
        )
        .groupBy("date")
        .agg(count("*").alias("day_mentions"), top_tickers.alias("leaders"))
        .select(
            "date", inline("leaders").alias("ticker", "est_mentions"), "day_mentions"
        )
        .where(col("est_mentions") >= col("day_mentions") * (0.75 * min_share))
        .select("date", "ticker", "day_mentions", "est_mentions")
    )
