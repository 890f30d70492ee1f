"""Migrate, backfill and compact stored quotes. The source is never modified, so a failed job loses no data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from tickframe import filesystem
from tickframe.functions.times import date_of
from tickframe.operators.quotes import normalize_timestamps
from tickframe.sources.lake import Lake
from tickframe.sources.salvage import SalvageResult, salvage_parquet
from tickframe.sources.schemas import LEGACY_QUOTES
from tickframe.sources.tables import (
    BACKFILLED_QUOTES,
    MIGRATED_QUOTES,
    PROCESSED_QUOTES,
)


def migrate_timestamps(lake: Lake, legacy_path: str) -> DataFrame:
    """Migrate readable quote files with nanosecond timestamps to a new table, and return that table."""
    salvaged = salvage_parquet(lake.spark, legacy_path, LEGACY_QUOTES)
    rows_written = lake.overwrite(MIGRATED_QUOTES, normalize_timestamps(salvaged.rows))
    _record_file_metrics(
        lake, "timestamp_migration", salvaged, rows_written=rows_written
    )
    return lake.read(MIGRATED_QUOTES)


def backfill_quotes(lake: Lake, legacy_path: str) -> DataFrame:
    """Backfill the processed zone from readable legacy files, skipping quotes that already exist.

    Returns the ``file_status`` of each file that has a ``date`` in its path.
    """
    salvaged = salvage_parquet(lake.spark, legacy_path, LEGACY_QUOTES)
    quotes = normalize_timestamps(salvaged.rows).withColumnRenamed(
        "quote_id", "legacy_id"
    )
    lake.append_new(
        BACKFILLED_QUOTES,
        quotes.withColumn("date", date_of("quoted_at")),
        ["legacy_id"],
    )
    _record_file_metrics(lake, "backfill", salvaged)
    statuses = [
        *((uri, "converted") for uri in salvaged.readable),
        *((uri, "failed") for uri in salvaged.errors),
    ]
    file_date = (
        regexp_extract("uri", r".*(\d{4}-\d\d-\d\d)", 1).try_cast("date").alias("date")
    )
    return (
        lake.spark.createDataFrame(statuses, "uri string, file_status string")
        .select(file_date, "file_status")
        .dropna()
    )


def _record_file_metrics(
    lake: Lake, step: str, salvaged: SalvageResult, **metrics: int
) -> None:
    for uri, error in salvaged.errors.items():
        lake.record("unreadable_file", file=uri, error=error)
    lake.record(
        step, converted=len(salvaged.readable), failed=len(salvaged.errors), **metrics
    )


def compact_processed_zone(source: Lake, target: Lake) -> DataFrame:
    """Compact a processed zone's small files into fewer files, conforming mixed schemas to the declared schema."""
    if (
        len({filesystem.qualified(lake.spark, lake.root) for lake in (source, target)})
        == 1
    ):
        raise ValueError(
            "Compact into another lake: overwriting a zone while reading it would lose it."
        )
    target.record(
        "compaction",
        rows_written=target.overwrite(PROCESSED_QUOTES, source.read(PROCESSED_QUOTES)),
    )
    return target.read(PROCESSED_QUOTES)
