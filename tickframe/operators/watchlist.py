"""Promote trending tickers to the watchlist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tickframe.functions.times import date_of
from tickframe.settings import ScanSettings

ADDED = "added"
PROMOTION_SOURCE = "forum"


def flag_watched(tickers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add an ``in_watchlist`` flag to a DataFrame with a ``ticker`` column."""
    watched = watchlist.select(
        col("symbol").alias("ticker"), lit(True).alias("in_watchlist")
    ).distinct()
    flagged = tickers.join(watched, "ticker", "left").fillna(False, ["in_watchlist"])
    return flagged.select(*tickers.columns, "in_watchlist")


def promotion_requests(
    totals: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return each scan's top tickers that meet the mention threshold. Lower-ranked ones never replace skipped ones."""
    is_top_ranked = col("position") <= settings.promote_top
    return totals.where(
        is_top_ranked & (col("mentions") >= settings.promote_min_mentions)
    )


def promotion_decisions(
    totals: DataFrame, changes: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Label each scan's top tickers with a decision, based on the list ``changes`` from ``promotion_requests``."""
    promoted = changes.dropna(subset="scan_position").selectExpr(
        "edited_at AS scan_at", "ticker", "true AS is_new"
    )
    decision = (
        when(col("mentions") < settings.promote_min_mentions, "below_threshold")
        .when(col("is_new"), ADDED)
        .otherwise("already_in_watchlist")
    )
    top_tickers = totals.where(col("position") <= settings.promote_top).join(
        promoted, ["scan_at", "ticker"], "left"
    )
    return top_tickers.select(
        "scan_at", "position", "ticker", "mentions", decision.alias("decision")
    )


def watchlist_additions(decisions: DataFrame) -> DataFrame:
    """Convert the ``added`` decisions into watchlist additions log entries."""
    added = decisions.where(col("decision") == ADDED).drop("decision")
    return added.withColumns(
        {"source": lit(PROMOTION_SOURCE), "date": date_of("scan_at")}
    )
