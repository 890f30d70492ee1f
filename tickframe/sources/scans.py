"""Read raw forum scan pages and extract posts and ticker mentions from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tickframe.functions.text import without_prose
from tickframe.functions.times import time_literal
from tickframe.operators import forum
from tickframe.operators.trending import (
    daily_scans,
    mentions_by_community,
    trending_snapshot,
)
from tickframe.settings import ScanSettings
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists
from tickframe.sources.tables import POST_MENTIONS, TRENDING
from tickframe.workspace import materialize


@dataclass(frozen=True)
class Scans:
    listings: DataFrame
    threads: DataFrame
    skipped_words: DataFrame
    settings: ScanSettings = ScanSettings()

    @classmethod
    def of(cls, inputs: Inputs, settings: ScanSettings = ScanSettings()) -> Scans:
        return cls(
            inputs.listings(), inputs.threads(), inputs.skipped_words(), settings
        )

    @classmethod
    def steered_by(cls, lists: Lists, settings: ScanSettings = ScanSettings()) -> Scans:
        """Load the scans using the lake's current ignore list instead of the initial one."""
        return cls(
            lists.inputs.listings(),
            lists.inputs.threads(),
            lists.skipped_words(),
            settings,
        )

    def at(self, scan_times: Sequence[datetime]) -> Scans:
        """Filter to the given scan times. Predicate pushdown avoids reading pages from other scans."""
        scan_filter = col("scan_at").isin(*map(time_literal, scan_times))
        return replace(
            self,
            listings=self.listings.where(scan_filter),
            threads=self.threads.where(scan_filter),
        )

    def only(self, scan_at: datetime | None = None) -> Scans:
        """Filter to a single scan, defaulting to the latest."""
        scan_at = scan_at or self.listings.agg(F.max("scan_at")).first()[0]
        return self.at([scan_at] if scan_at else [])

    def last_of_each_day(self, num_days: int | None = None) -> Scans:
        """Filter to the last scan of each day, optionally limited to the latest ``num_days`` days."""
        scan_times = sorted(row.scan_at for row in daily_scans(self.listings).collect())
        return self.at(
            [
                ts
                for ts in scan_times
                if num_days is None
                or (scan_times[-1].date() - ts.date()).days < num_days
            ]
        )

    def fingerprints(self) -> DataFrame:
        """Compute a ``fingerprint`` per ``scan_at`` to detect page or settings changes, without reading page bodies."""
        page_hashes = self.listings.select(
            "scan_at", xxhash64("listing_id", "fetched_at").alias("listing")
        ).unionByName(
            self.threads.select(
                "scan_at", xxhash64("fetch_id", "fetched_at").alias("thread")
            ),
            True,
        )
        hash_sums = [
            F.sum(col(page_type).cast("decimal(20)")).alias(page_type)
            for page_type in ("listing", "thread")
        ]
        fingerprint = xxhash64("listing", "thread", lit(repr(self.settings))).alias(
            "fingerprint"
        )
        return (
            page_hashes.groupBy("scan_at")
            .agg(*hash_sums)
            .dropna(subset="listing")
            .select("scan_at", fingerprint)
        )

    def posts(self, preprocess: forum.TextPreprocessor = without_prose) -> DataFrame:
        """Return each scan's recent posts. By default, message text is reduced to candidate tickers."""
        pages = (
            forum.filter_communities(df, self.settings.communities)
            for df in (self.listings, self.threads)
        )
        return forum.recent_posts(
            forum.parse_versions(*pages, preprocess), self.settings.lookback_hours
        )

    def posts_with_text(self) -> DataFrame:
        """Return each scan's recent posts with the full message text."""
        return self.posts(forum.whole_text)

    def mentions(self) -> DataFrame:
        """Return one row per mention. Posts are not deduplicated across scans."""
        return forum.extract_mentions(
            forum.forum_messages(self.posts()), self.skipped_words
        )

    def by_community(self) -> DataFrame:
        return mentions_by_community(self.mentions())

    def post_mentions(self) -> DataFrame:
        """Return mentions per post and ticker, using only the latest version of each post."""
        return forum.post_mentions(
            forum.latest_post_versions(self.posts()), self.skipped_words
        )


def open_snapshots(
    inputs: Inputs, lake_root: str | None = None, num_days: int | None = None
) -> DataFrame:
    """Read daily snapshots from ``lake_root`` if given, or compute them, optionally for the latest ``num_days``."""
    if lake_root:
        lake = Lake(inputs.spark, lake_root)
        latest_date = lit(max(lake.partition_names(TRENDING), default=None)).cast(
            "date"
        )
        return lake.read(TRENDING).where(
            lit(True) if num_days is None else col("scan_date") > latest_date - num_days
        )
    scans = Scans.of(inputs).last_of_each_day(num_days)
    return trending_snapshot(
        daily_scans(scans.listings), materialize(scans.by_community())
    )


def open_post_mentions(inputs: Inputs, lake_root: str | None = None) -> DataFrame:
    """Read the merged mentions from ``lake_root`` if given, otherwise compute them from the raw pages."""
    if lake_root:
        return Lake(inputs.spark, lake_root).read(POST_MENTIONS).drop("date")
    return Scans.of(inputs).post_mentions()
