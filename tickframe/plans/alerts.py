"""Publish the active buy signals and the daily digest from lake tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickframe.operators.digest import build_daily_digest
from tickframe.operators.reports import range_movers
from tickframe.operators.signals import buy_signals
from tickframe.operators.trending import snapshot_totals
from tickframe.settings import DigestSettings, SignalRules
from tickframe.sources import tables
from tickframe.sources.lake import Lake


def publish_signals(lake: Lake, rules: SignalRules = SignalRules()) -> DataFrame:
    """Detect buy signals in the feature table and write them. A missing feature table yields no signals."""
    signal_count = lake.overwrite(
        tables.BUY_SIGNALS, buy_signals(lake.read(tables.ML_FEATURES), rules)
    )
    lake.record("buy_signals", signals=signal_count)
    return lake.read(tables.BUY_SIGNALS)


def publish_digest(
    lake: Lake,
    day: date | None = None,
    settings: DigestSettings = DigestSettings(),
    rules: SignalRules = SignalRules(),
) -> DataFrame:
    """Publish the signals, then overwrite the digest partition for ``day``.

    ``day`` defaults to the latest snapshot date, falling back to the latest quote date.
    A missing table leaves its section empty.
    """
    signals = publish_signals(lake, rules)
    snapshots = lake.read(tables.TRENDING)
    stats = lake.read(tables.DAILY_STATS)
    day = (
        day
        or snapshots.agg(F.max("scan_date")).first()[0]
        or stats.agg(F.max("date")).first()[0]
    )
    digest_date = lit(day).cast("date")
    trending = snapshot_totals(snapshots).where(col("scan_date") == digest_date)
    digest = build_daily_digest(
        signals,
        range_movers(stats, settings.top_movers),
        trending.where(col("position") <= settings.top_trending),
        lake.read(tables.WATCHLIST_ADDITIONS).where(col("date") == digest_date),
    )
    lake.replace_partitions(
        tables.DIGEST, digest.withColumn("date", digest_date), also_clear=[day]
    )
    return (
        lake.read(tables.DIGEST).where(col("date").eqNullSafe(digest_date)).drop("date")
    )
