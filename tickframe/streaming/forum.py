"""Streaming jobs for incoming forum pages.

A thread can arrive long before or after its post, and a refetched page can invalidate earlier results.
Stream-stream joins support neither unbounded lateness nor retractions. Instead, each stream logs its observations
without the free text, partitioned by scan date, and uses that log to recompute only the results a batch affects.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.times import date_of
from tickframe.operators import forum
from tickframe.operators.lookup import lookup_join
from tickframe.operators.trending import trending_windows
from tickframe.settings import ScanSettings, StreamSettings
from tickframe.sources.lake import Lake, Table, collect_partition_values
from tickframe.sources.tables import (
    BY_DATE,
    POST_MENTIONS,
    SCAN_COUNTS,
    TRENDING_WINDOWS,
    compute_bucket,
)
from tickframe.streaming.runner import (
    ensure_bucket_count,
    log_batch,
    start_stream,
    get_stream_folder,
)
from tickframe.workspace import materialize

_POST_MENTIONS = Table(
    get_stream_folder("trending/post_mentions"), POST_MENTIONS.ddl, BY_DATE
)


def stream_scan_counts(
    listings: DataFrame,
    threads: DataFrame,
    stop_words: DataFrame,
    lake: Lake,
    stream_settings: StreamSettings = StreamSettings(),
    scan_settings: ScanSettings = ScanSettings(),
) -> StreamingQuery:
    """Maintain page, post, comment, mention and ticker counts per scan and community."""
    key_columns = ["scan_at", "community"]
    listings, threads = (
        forum.filter_communities(df, scan_settings.communities)
        for df in (listings, threads)
    )
    pages = listings.select(*key_columns, "listing_id")

    def upsert_scan_counts(batch: DataFrame, batch_id: int) -> None:
        log, new_rows = _log_post_observations(lake, "scan_counts", batch, batch_id)
        pruned_log = log.where(
            col("date").isin(collect_partition_values(new_rows, "date"))
        )
        affected_rows = lookup_join(
            pruned_log,
            new_rows.select(*key_columns).distinct(),
            key_columns,
            ["post_id", "listing_id"],
        )
        posts = materialize(
            forum.recent_posts(affected_rows, scan_settings.lookback_hours)
        )
        counts = forum.scan_counts(
            affected_rows.where(col("listing_id").isNotNull()), posts, stop_words
        )
        lake.upsert(
            SCAN_COUNTS, counts.withColumn("date", date_of("scan_at")), key_columns
        )

    observations = forum.parse_versions(listings, threads).unionByName(
        pages, allowMissingColumns=True
    )
    return start_stream(
        observations, lake, "scan_counts", upsert_scan_counts, stream_settings.interval
    )


def stream_trending(
    listings: DataFrame,
    threads: DataFrame,
    stop_words: DataFrame,
    lake: Lake,
    stream_settings: StreamSettings = StreamSettings(),
    scan_settings: ScanSettings = ScanSettings(),
) -> StreamingQuery:
    """Maintain ticker rankings for each sliding 24-hour window, counting each post once.

    A post's versions can be in any date partition of the log, so a bucketed index maps each post to its partitions.
    """
    ensure_bucket_count(lake, "trending", stream_settings.key_buckets)
    listings, threads = (
        forum.filter_communities(df, scan_settings.communities)
        for df in (listings, threads)
    )

    def update_trending(batch: DataFrame, batch_id: int) -> None:
        log, new_rows = _log_post_observations(lake, "trending", batch, batch_id)
        index_entries = new_rows.select(
            *forum.POST_KEY,
            "date",
            compute_bucket(stream_settings.key_buckets, *forum.POST_KEY).alias(
                "bucket"
            ),
        ).distinct()
        index, affected_posts = log_batch(
            lake, "trending/post_dates", index_entries, batch_id, "bucket"
        )
        index = index.where(
            col("bucket").isin(collect_partition_values(affected_posts, "bucket"))
        )
        scan_dates = collect_partition_values(
            index.join(affected_posts, forum.POST_KEY, "left_semi"), "date"
        )
        affected_rows = log.where(col("date").isin(scan_dates)).join(
            affected_posts, forum.POST_KEY, "left_semi"
        )
        posts = forum.latest_post_versions(
            forum.recent_posts(affected_rows, scan_settings.lookback_hours)
        )
        mentions = forum.post_mentions(posts, stop_words).withColumn(
            "date", date_of("created_at")
        )
        # A post's versions can have different creation times, so stale rows may be in any of those date partitions.
        version_dates = (
            affected_rows.select(
                *forum.POST_KEY, date_of("post.created_at").alias("date")
            )
            .dropna()
            .distinct()
        )
        lake.replace_rows(_POST_MENTIONS, mentions, forum.POST_KEY, stale=version_dates)
        _rank_windows(
            lake, collect_partition_values(version_dates, "date"), scan_settings
        )

    return start_stream(
        forum.parse_versions(listings, threads),
        lake,
        "trending",
        update_trending,
        stream_settings.interval,
    )


def _log_post_observations(
    lake: Lake, stream_name: str, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    return log_batch(
        lake,
        f"{stream_name}/sightings",
        batch.withColumn("date", date_of("scan_at")),
        batch_id,
        "date",
    )


def _rank_windows(
    lake: Lake, changed_dates: set[date], scan_settings: ScanSettings
) -> None:
    """Recompute rankings for windows overlapping the changed dates, i.e. starting on them or one day earlier."""
    one_day = timedelta(days=1)
    start_dates = changed_dates | {day - one_day for day in changed_dates}
    post_dates = start_dates | {day + one_day for day in start_dates}
    mentions = lake.read(_POST_MENTIONS).where(col("date").isin(post_dates))
    windows = trending_windows(mentions, scan_settings.min_mentions).withColumn(
        "date", date_of("window_start")
    )
    lake.replace_partitions(
        TRENDING_WINDOWS,
        windows.where(col("date").isin(start_dates)),
        also_clear=start_dates,
    )
