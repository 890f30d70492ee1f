"""Process forum scans: write snapshots, promote tickers to the watchlist and merge post mentions."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickframe.functions.times import date_of
from tickframe.operators import forum, trending
from tickframe.operators.list_edits import IGNORE_LIST, WATCHLIST, drop_ignored_at_scan
from tickframe.operators.watchlist import (
    flag_watched,
    promotion_decisions,
    promotion_requests,
    watchlist_additions,
)
from tickframe.plans.lists import extend_history
from tickframe.settings import ScanSettings
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists
from tickframe.sources.scans import Scans
from tickframe.sources.tables import (
    POST_MENTIONS,
    POST_VERSIONS,
    COMPLETED_SCANS,
    TRENDING,
    WATCHLIST_ADDITIONS,
)
from tickframe.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class PromotionResult:
    """Promotion ``decisions`` for the top tickers, list ``changes`` including promotions, and the saved ``watchlist``."""

    decisions: DataFrame
    changes: DataFrame
    watchlist: DataFrame
    watchlist_size: int

    def beside(self, totals: DataFrame) -> DataFrame:
        """Left join the promotion ``decision`` onto the ranked tickers."""
        decisions = self.decisions.select("scan_at", "ticker", "decision")
        return totals.drop("communities").join(decisions, ["scan_at", "ticker"], "left")


def store_scans(lists: Lists, scans: Scans, by_community: DataFrame) -> PromotionResult:
    """Write snapshots for ``scans`` and promote their top tickers, using the materialized ``by_community`` counts."""
    _, promotions = run_concurrently(
        lists.lake.spark,
        partial(
            write_trending,
            lists.lake,
            trending.daily_scans(scans.listings),
            by_community,
            scans.settings,
        ),
        partial(grow_watchlist, lists, by_community, scans.settings),
    )
    return promotions


def run_scans(lists: Lists, scans: Scans) -> DataFrame:
    """Parse and store ``scans``. Returns the ranked tickers with their promotion decisions and the watchlist size."""
    by_community = materialize(scans.by_community())
    promotions, totals = run_concurrently(
        lists.lake.spark,
        partial(store_scans, lists, scans, by_community),
        partial(trending.trending_totals, by_community, scans.settings.min_mentions),
    )
    watchlist_size = lit(promotions.watchlist_size).cast("long").alias("watchlist_size")
    return promotions.beside(totals).select(
        "ticker", "scan_at", "mentions", "position", "decision", watchlist_size
    )


def run_new_scans(lists: Lists, settings: ScanSettings = ScanSettings()) -> None:
    """Incrementally process scans that are new to this lake or whose pages have changed since the last run."""
    lake = lists.lake
    scans = Scans.steered_by(lists, settings)
    landed = materialize(scans.fingerprints())
    pending = [
        row.scan_at
        for row in landed.join(
            lake.read(COMPLETED_SCANS), landed.columns, "left_anti"
        ).collect()
    ]
    if pending:
        store_scans(
            lists, scans.at(pending), materialize(scans.at(pending).by_community())
        )
        lake.overwrite(COMPLETED_SCANS, landed)
    lake.record("forum_scans", parsed=len(pending))


def run_timeline(
    lists: Lists, settings: ScanSettings = ScanSettings()
) -> tuple[DataFrame, PromotionResult]:
    """Replay all landed edits and scans in event-time order, applying the ignore list as of each scan.

    Only edits change the ignore list and promotions only add tickers, so no loop over the scans is needed.
    Returns the ranked tickers, with their decisions and final watchlist membership, and the promotion result.
    """
    inputs = lists.inputs
    lists.log_edits(inputs.list_edits())
    scans = Scans(
        inputs.listings(),
        inputs.threads(),
        inputs.stop_words().toDF("ticker"),
        settings,
    )
    counts, changes = run_concurrently(
        inputs.spark, lambda: materialize(scans.by_community()), lists.changes
    )
    by_community = materialize(drop_ignored_at_scan(counts, changes))
    promotions, totals, _ = run_concurrently(
        inputs.spark,
        partial(store_scans, lists, scans, by_community),
        partial(trending.trending_totals, by_community, settings.min_mentions),
        partial(lists.save, changes, [IGNORE_LIST]),
    )
    extend_history(lists.lake, promotions.changes)
    return flag_watched(promotions.beside(totals), promotions.watchlist), promotions


def write_trending(
    lake: Lake, daily_scans: DataFrame, by_community: DataFrame, settings: ScanSettings
) -> None:
    """Write one snapshot per day, overwriting that day's partition unless it holds a later scan."""
    if lake.has(TRENDING):
        existing = lake.read_partitions_of(
            TRENDING, daily_scans.withColumn("scan_date", date_of("scan_at"))
        )
        existing_headers = trending.snapshot_headers(existing)
        latest_scans = trending.daily_scans(
            daily_scans.union(existing_headers.select("scan_at"))
        )
        daily_scans = materialize(
            trending.filter_daily_scans(daily_scans, latest_scans)
        )
    lake.replace_partitions(
        TRENDING,
        trending.trending_snapshot(daily_scans, by_community, settings.min_mentions),
    )


def grow_watchlist(
    lists: Lists, by_community: DataFrame, settings: ScanSettings = ScanSettings()
) -> PromotionResult:
    """Promote each scan's top tickers as of the scan time, log the additions by day and save the watchlist.

    Idempotent: a rerun replays the same events, so it makes the same decisions and does not re-add removed tickers.
    """
    lake = lists.lake
    top_tickers = materialize(
        trending.top_trending(by_community, settings.promote_top, settings.min_mentions)
    )
    changes = lists.changes(promotion_requests(top_tickers, settings))
    decisions = promotion_decisions(top_tickers, changes, settings)
    members, _ = run_concurrently(
        lake.spark,
        partial(lists.save, changes, [WATCHLIST]),
        partial(
            lake.append_new,
            WATCHLIST_ADDITIONS,
            watchlist_additions(decisions),
            ["scan_at", "ticker"],
        ),
    )
    watchlist_size = members.count()
    lake.record("watchlist", size=watchlist_size)
    return PromotionResult(
        decisions,
        changes,
        members.withColumnRenamed("ticker", "symbol"),
        watchlist_size,
    )


def merge_post_mentions(lake: Lake, scans: Scans) -> None:
    """Upsert post mentions, keeping only the latest version of each post. Scans may arrive out of order."""
    incoming = forum.latest_post_versions(scans.posts()).withColumn(
        "date", date_of("created_at")
    )
    stored = lake.read(POST_VERSIONS).withColumnsRenamed(
        {"scan_at": "stored_scan_at", "date": "stored_date"}
    )
    is_current = col("stored_scan_at").isNull() | (
        col("scan_at") >= col("stored_scan_at")
    )
    posts = materialize(incoming.join(stored, forum.POST_KEY, "left").where(is_current))
    stale_keys = posts.where(col("stored_date").isNotNull()).select(
        *forum.POST_KEY, col("stored_date").alias("date")
    )
    mentions = forum.post_mentions(posts, scans.skipped_words).withColumn(
        "date", date_of("created_at")
    )
    # Write the versions last so that a rerun after a partial failure still finds the rows to replace.
    lake.replace_rows(POST_MENTIONS, mentions, forum.POST_KEY, stale=stale_keys)
    lake.replace_rows(
        POST_VERSIONS,
        posts.select(*POST_VERSIONS.schema.names),
        forum.POST_KEY,
        stale=stale_keys,
    )
