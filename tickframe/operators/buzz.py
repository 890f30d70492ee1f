"""Compare forum activity with prices. ``mentions`` is always the table with posts deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    sort_array,
    sqrt,
    unix_date,
    when,
)

from tickframe.functions.times import date_of, hours
from tickframe.operators.asof import asof_join
from tickframe.operators.daily import aggregate_by_symbol_day
from tickframe.operators.forum import POST_KEY
from tickframe.operators.lookup import lookup_join
from tickframe.operators.quotes import filter_symbols, filter_priced
from tickframe.operators.ranking import with_row_number
from tickframe.operators.reports import latest_per_symbol
from tickframe.operators.trending import most_mentioned_first
from tickframe.operators.watchlist import flag_watched


def trending_with_signals(
    totals: DataFrame,
    signals: DataFrame,
    stats: DataFrame,
    volatility: DataFrame,
    watchlist: DataFrame,
) -> DataFrame:
    """Enrich a scan's trending tickers with their active signals and latest price and volatility."""
    signal_names = signals.groupBy("symbol").agg(
        sort_array(collect_list("signal")).alias("signals")
    )
    enriched = (
        totals.selectExpr("ticker AS symbol", "position", "mentions")
        .join(signal_names, "symbol", "left")
        .join(latest_per_symbol(stats, "avg_price"), "symbol", "left")
        .join(latest_per_symbol(volatility, "annualized_volatility"), "symbol", "left")
        .withColumn("signals", coalesce("signals", array()))
    )
    return flag_watched(enriched.withColumnRenamed("symbol", "ticker"), watchlist)


def daily_buzz(mentions: DataFrame) -> DataFrame:
    """Count mentions and posts per symbol and post date."""
    return mentions.groupBy(
        col("ticker").alias("symbol"), date_of("created_at").alias("date")
    ).agg(F.sum("mentions").alias("mentions"), count("*").alias("posts"))


def detect_mention_spikes(
    daily_mentions: DataFrame, lookback_days: int = 7, min_score: float = 3.0
) -> DataFrame:
    """Return ``daily_buzz`` rows with far more posts than the symbol's share over the prior ``lookback_days`` predicts.

    Comparing shares instead of counts avoids false spikes from high-volume days or days without scans. The ``score``
    is the excess in Poisson standard deviations.
    """
    lookback_window = Window.orderBy(unix_date("date")).rangeBetween(-lookback_days, -1)
    daily_activity = (
        daily_mentions.groupBy("date")
        .agg(F.sum("posts").alias("all_posts"))
        .select(
            "date",
            (col("all_posts") / F.sum("all_posts").over(lookback_window)).alias(
                "activity"
            ),
        )
    )
    prior_posts = coalesce(
        F.sum("posts").over(lookback_window.partitionBy("symbol")), lit(0)
    )
    expected = col("expected_posts")
    return (
        daily_mentions.join(broadcast(daily_activity), "date")
        .select(
            *daily_mentions.columns,
            (prior_posts * col("activity")).alias("expected_posts")
        )
        .withColumn("score", (col("posts") - expected) / sqrt(expected + 1))
        .where(col("score") >= min_score)
    )


def buzz_and_volatility(
    daily_mentions: DataFrame, stats: DataFrame, volatility: DataFrame
) -> DataFrame:
    """Full outer join daily mentions with market data on symbol and date, and add the prior day's mentions."""
    join_keys = ["symbol", "date"]
    market = stats.select(*join_keys, "avg_price", "range_pct", "total_volume").join(
        volatility.select(*join_keys, "annualized_volatility"), join_keys, "left"
    )
    prior_day_window = (
        Window.partitionBy("symbol").orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    return (
        daily_mentions.join(market, join_keys, "full")
        .withColumn("prior_day_mentions", F.sum("mentions").over(prior_day_window))
        .fillna(0, ["mentions", "posts", "prior_day_mentions"])
        .select(
            *daily_mentions.columns,
            "prior_day_mentions",
            *market.drop(*join_keys).columns
        )
    )


def mention_prices(mentions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Look up each mention's price as of its post time and 24 hours later. Reads ``mentions`` twice."""
    posts = mentions.select(col("ticker").alias("symbol"), *POST_KEY, "created_at")
    price_lookups = posts.withColumn(
        "asked_at", explode(array("created_at", col("created_at") + hours(24)))
    )
    mentioned_quotes = filter_symbols(filter_priced(quotes), posts)
    prices = mentioned_quotes.select("symbol", "quoted_at", "quote_id", "price")
    is_post_time = col("asked_at") == col("created_at")
    return (
        asof_join(
            price_lookups,
            prices,
            "symbol",
            ["asked_at", *POST_KEY, "created_at"],
            ["quoted_at", "quote_id"],
        )
        .groupBy(*POST_KEY, col("symbol").alias("ticker"), "created_at")
        .agg(
            F.max(when(is_post_time, col("quoted_at"))).alias("priced_at"),
            F.max(when(is_post_time, col("price"))).alias("price_at_post"),
            F.max(when(~is_post_time, col("price"))).alias("price_next_day"),
        )
        .withColumn(
            "return_pct", (col("price_next_day") / col("price_at_post") - 1) * 100
        )
    )


def anomaly_days(anomalies: DataFrame) -> DataFrame:
    """Aggregate price anomalies per symbol and day into the first timestamp, the count and the highest severity."""
    return aggregate_by_symbol_day(
        anomalies,
        F.min("quoted_at").alias("first_at"),
        count("*").alias("anomalies"),
        when(bool_or(col("severity") == "high"), "high")
        .otherwise("medium")
        .alias("severity"),
    )


def anomaly_buzz(daily_anomalies: DataFrame, mentions: DataFrame) -> DataFrame:
    """Enrich ``anomaly_days`` with mention counts for the 24 hours before and after each day's first anomaly.

    That interval spans at most three dates, so including the date in the join key limits each post to three matches.
    """
    join_keys = ["symbol", "date"]
    candidate_dates = explode(sequence(date_sub("date", 1), date_add("date", 1)))
    posts = mentions.selectExpr(
        "ticker AS symbol", "date(created_at) AS day", "created_at", "mentions"
    )

    def sum_mentions_between(start_hours: int, end_hours: int) -> Column:
        offset = col("created_at") - col("first_at")
        return F.sum(
            when(
                (offset >= hours(start_hours)) & (offset < hours(end_hours)),
                col("mentions"),
            )
        )

    mention_counts = (
        lookup_join(
            posts,
            daily_anomalies.select(
                *join_keys, "first_at", candidate_dates.alias("day")
            ),
            ["symbol", "day"],
            ["created_at"],
        )
        .groupBy(*join_keys)
        .agg(
            sum_mentions_between(-24, 0).alias("mentions_before"),
            sum_mentions_between(0, 24).alias("mentions_after"),
        )
    )
    return daily_anomalies.join(mention_counts, join_keys, "left").fillna(
        0, ["mentions_before", "mentions_after"]
    )


def find_ignore_candidates(
    mentions: DataFrame, quotes: DataFrame, watchlist: DataFrame, min_mentions: int = 2
) -> DataFrame:
    """Return words detected as tickers that were never cashtagged, quoted or watched, ranked by mention count."""
    known_symbols = (
        quotes.select("symbol")
        .union(watchlist.select("symbol"))
        .distinct()
        .toDF("ticker")
    )
    candidates = (
        mentions.groupBy("ticker")
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("posts"),
            count_distinct("community").alias("communities"),
            F.sum("cashtags").alias("cashtags"),
        )
        .where((col("mentions") >= min_mentions) & (col("cashtags") == 0))
        .drop("cashtags")
    )
    return with_row_number(
        candidates.join(known_symbols, "ticker", "left_anti"), most_mentioned_first()
    )
