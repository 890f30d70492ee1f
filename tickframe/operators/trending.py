"""Per-scan ticker rankings, daily trending snapshots, and views over those snapshots.

A snapshot is stored as multiple records rather than one document, so it scales to any number of tickers and communities:

- one ``header`` with the scan timestamp, the trending ticker count and the top 20, even for an empty scan;
- one ``total`` per trending ticker;
- one ``community`` record per ticker in a community's top 50.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    explode,
    flatten,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    when,
    window,
)

from tickframe.functions.times import date_of
from tickframe.operators.ranking import latest_per_group, with_row_number, top_k
from tickframe.operators.watchlist import flag_watched
from tickframe.settings import ScanSettings

SNAPSHOT_TOP_K = 20
COMMUNITY_TOP_K = 50
HISTORY_TOP_K = 10


def most_mentioned_first() -> list[Column | str]:
    return [-col("mentions"), "ticker"]


def daily_scans(listings: DataFrame) -> DataFrame:
    """Return the latest scan timestamp for each day."""
    return (
        listings.groupBy(date_of("scan_at").alias("day"))
        .agg(F.max("scan_at").alias("scan_at"))
        .drop("day")
    )


def filter_daily_scans(df: DataFrame, scans: DataFrame) -> DataFrame:
    """Filter ``df`` to ``scans``, which has at most one scan per day and is small enough to broadcast."""
    return df.join(broadcast(scans), "scan_at", "left_semi")


def mentions_by_community(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("scan_at", "community", "ticker").agg(
        count("*").alias("mentions")
    )


def community_top_k(by_community: DataFrame, k: int = COMMUNITY_TOP_K) -> DataFrame:
    """Return the ``k`` most mentioned tickers per scan and community, with no minimum mention count."""
    return top_k(by_community, k, most_mentioned_first(), per=["scan_at", "community"])


def _total_mentions(by_community: DataFrame, min_mentions: int) -> DataFrame:
    totals = by_community.groupBy("scan_at", "ticker").agg(
        F.sum("mentions").alias("mentions"), count("*").alias("communities")
    )
    return totals.where(col("mentions") >= min_mentions)


def trending_totals(
    by_community: DataFrame, min_mentions: int = ScanSettings.min_mentions
) -> DataFrame:
    """Rank the tickers in each scan that have at least ``min_mentions`` across all communities."""
    return with_row_number(
        _total_mentions(by_community, min_mentions),
        most_mentioned_first(),
        per=["scan_at"],
    )


def top_trending(
    by_community: DataFrame, k: int, min_mentions: int = ScanSettings.min_mentions
) -> DataFrame:
    """Return the top ``k`` rows per scan of ``trending_totals`` without computing the full ranking."""
    return top_k(
        _total_mentions(by_community, min_mentions),
        k,
        most_mentioned_first(),
        per=["scan_at"],
    )


def trending_windows(
    post_mentions: DataFrame, min_mentions: int = ScanSettings.min_mentions
) -> DataFrame:
    """Rank tickers in 24-hour windows of post creation time, sliding every six hours."""
    totals = (
        post_mentions.groupBy(window("created_at", "24 hours", "6 hours"), "ticker")
        .agg(F.sum("mentions").alias("mentions"))
        .where(col("mentions") >= min_mentions)
        .selectExpr(
            "window.start AS window_start",
            "ticker",
            "window.end AS window_end",
            "mentions",
        )
    )
    return with_row_number(totals, most_mentioned_first(), per=["window_start"])


def trending_snapshot(
    scans: DataFrame,
    by_community: DataFrame,
    min_mentions: int = ScanSettings.min_mentions,
) -> DataFrame:
    """Build snapshot records for ``scans`` (at most one scan per day). Reads ``by_community`` once per record type."""
    counts = filter_daily_scans(by_community, scans)
    totals = trending_totals(counts, min_mentions).drop("communities")
    top_entry = when(
        col("position") <= SNAPSHOT_TOP_K, struct("position", "ticker", "mentions")
    )
    headers = (
        totals.unionByName(scans, allowMissingColumns=True)
        .groupBy("scan_at")
        .agg(
            count("ticker").alias("total_unique_tickers"),
            sort_array(collect_list(top_entry)).alias("top_20"),
        )
    )
    return (
        headers.withColumn("record", lit("header"))
        .unionByName(
            totals.withColumn("record", lit("total")), allowMissingColumns=True
        )
        .unionByName(
            community_top_k(counts).withColumn("record", lit("community")),
            allowMissingColumns=True,
        )
        .withColumn("scan_date", date_of("scan_at"))
    )


def snapshot_headers(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(col("record") == "header").select(
        "scan_date", "scan_at", "total_unique_tickers", "top_20"
    )


def snapshot_totals(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(col("record") == "total").select(
        "scan_date", "position", "ticker", "mentions"
    )


def snapshot_communities(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(col("record") == "community").select(
        "scan_date", "community", "ticker", "mentions"
    )


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Return each day's ranked tickers. An empty snapshot yields one row with position 0 and a null ticker."""
    headers = snapshot_headers(snapshots).drop("top_20")
    return (
        snapshot_totals(snapshots)
        .join(broadcast(headers), "scan_date")
        .unionByName(
            headers.where(col("total_unique_tickers") == 0), allowMissingColumns=True
        )
        .fillna(0, ["position", "mentions"])
        .withColumn("in_top_20", col("position").between(1, SNAPSHOT_TOP_K))
        .select(
            "scan_date",
            "position",
            "ticker",
            "mentions",
            "in_top_20",
            "scan_at",
            "total_unique_tickers",
        )
    )


def trending_as_of(
    snapshots: DataFrame, watchlist: DataFrame, fallback_days: int = 1
) -> DataFrame:
    """Return the top 20 as of each day from the latest snapshot within ``fallback_days``, even if it is empty."""
    covered_dates = explode(sequence("scan_date", date_add("scan_date", fallback_days)))
    candidates = snapshot_headers(snapshots).withColumn("requested_date", covered_dates)
    latest = latest_per_group(
        candidates, ["requested_date"], ["scan_date"], ["scan_date", "top_20"]
    ).select("*", inline("top_20"))
    return flag_watched(
        latest.select("requested_date", "position", "scan_date", "ticker", "mentions"),
        watchlist,
    )


def mention_matrix(
    snapshots: DataFrame, watchlist: DataFrame, communities: Sequence[str]
) -> DataFrame:
    """Pivot mentions of each day's top 20 into one column per community, with 0 outside that community's top 50."""
    top_tickers = snapshot_headers(snapshots).select("scan_date", inline("top_20"))
    community_counts = (
        snapshot_communities(snapshots)
        .where(col("community").isin(*communities))
        .groupBy("scan_date", "ticker")
        .agg(
            map_from_entries(collect_list(struct("community", "mentions"))).alias(
                "cells"
            )
        )
    )
    flagged = flag_watched(
        top_tickers.selectExpr("scan_date", "ticker", "position", "mentions AS total"),
        watchlist,
    )
    pivot_columns = [
        coalesce(col("cells")[name], lit(0)).alias(name) for name in communities
    ]
    return flagged.join(community_counts, ["scan_date", "ticker"], "left").select(
        *flagged.columns, *pivot_columns
    )


def trending_history(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Return mentions per snapshot for tickers that reached a top 10 in the last ``days``, with 0 outside the top 20.

    The result is empty with fewer than two snapshots. At most ``days`` headers are collected, so they fit in one row.
    """
    recent_headers = snapshot_headers(snapshots).orderBy(desc("scan_date")).limit(days)
    headers = collect_list(struct("scan_date", "top_20"))
    period_headers = F.filter(
        "headers", lambda header: datediff("last_date", header.scan_date) < days
    )
    top_entries = F.filter(
        flatten("period.top_20"), lambda entry: entry.position <= HISTORY_TOP_K
    )
    mentions_by_ticker = map_from_arrays("top_20.ticker", "top_20.mentions")
    return (
        recent_headers.agg(
            headers.alias("headers"), F.max("scan_date").alias("last_date")
        )
        .select(period_headers.alias("period"))
        .where(size("period") >= 2)
        .withColumn("ticker", explode(array_distinct(top_entries.ticker)))
        .select("ticker", inline("period"))
        .select(
            "scan_date",
            "ticker",
            coalesce(mentions_by_ticker[col("ticker")], lit(0)).alias("mentions"),
        )
    )
