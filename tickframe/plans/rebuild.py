"""Rebuild the three analytics tables from all quotes, and report their size and freshness."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickframe.operators.daily import daily_stats, volatility_metrics
from tickframe.operators.features import ml_features
from tickframe.operators.reports import table_freshness
from tickframe.sources.catalog import register_table
from tickframe.sources.lake import Lake, Table, many_small_files
from tickframe.sources.tables import (
    DAILY_STATS,
    FEATURE_LAYOUTS,
    ML_FEATURES,
    VOLATILITY_METRICS,
)
from tickframe.workspace import materialize, run_concurrently

ANALYTICS_TABLES = (DAILY_STATS.name, ML_FEATURES.name, VOLATILITY_METRICS.name)


def feature_table(lake: Lake, layout: str | None = None) -> Table:
    """Return the feature table for a partition layout. Defaults to the existing layout, or ``date`` for a new lake.

    ``symbol`` suits single-symbol lookups. ``date`` writes far fewer files and supports incremental merges.
    """
    return FEATURE_LAYOUTS[
        layout or ("symbol" if lake.has_folders(ML_FEATURES, "symbol") else "date")
    ]


def rebuild_daily_stats(lake: Lake, quotes: DataFrame) -> dict[str, int]:
    return {
        "rows_written": lake.overwrite(DAILY_STATS, daily_stats(quotes)),
        "rows_read": quotes.count(),
    }


def rebuild_features(
    lake: Lake, quotes: DataFrame, layout: str | None
) -> dict[str, int]:
    return {
        "rows_written": lake.overwrite(feature_table(lake, layout), ml_features(quotes))
    }


def rebuild_volatility(lake: Lake, quotes: DataFrame) -> dict[str, int]:
    return {
        "rows_written": lake.overwrite(VOLATILITY_METRICS, volatility_metrics(quotes))
    }


def rebuild_analytics(
    lake: Lake,
    quotes: DataFrame,
    tables: Sequence[str] = ANALYTICS_TABLES,
    feature_layout: str | None = None,
) -> None:
    """Overwrite the given tables concurrently and record the status of each.

    A failed rebuild doesn't stop the others; its error is raised after they finish.
    """
    rebuilds = {
        DAILY_STATS.name: partial(rebuild_daily_stats, lake, quotes),
        ML_FEATURES.name: partial(rebuild_features, lake, quotes, feature_layout),
        VOLATILITY_METRICS.name: partial(rebuild_volatility, lake, quotes),
    }
    run_concurrently(
        lake.spark,
        *[partial(_run_and_record, lake, name, rebuilds[name]) for name in tables]
    )


def _run_and_record(
    lake: Lake, table_name: str, rebuild: Callable[[], dict[str, int]]
) -> None:
    try:
        metrics = rebuild()
    except Exception as error:
        lake.record(table_name, status="failed", error=str(error))
        raise
    lake.record(table_name, status="succeeded", **metrics)


def describe_analytics(lake: Lake) -> DataFrame:
    """Return the size and freshness of each analytics table, omitting missing or empty tables."""
    return table_freshness(
        {
            table.name: lake.read(table)
            for table in (DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS)
        }
    )


def register_analytics(
    lake: Lake, database: str = "analytics", repoint: bool = False
) -> DataFrame:
    """Register the three analytics tables and return their row counts per partition, queried through the catalog."""
    counts = []
    for table in (DAILY_STATS, feature_table(lake), VOLATILITY_METRICS):
        catalog_table = lake.spark.table(register_table(lake, table, database, repoint))
        (partition_column,) = table.partition_by
        partition_counts = catalog_table.groupBy(partition_column).count()
        counts.append(
            partition_counts.select(
                lit(table.name), col(partition_column).cast("string"), "count"
            )
        )
    all_counts = (
        reduce(DataFrame.union, counts)
        .toDF("table_name", "partition_value", "row_count")
        .fillna("")
    )
    # File listing for catalog tables is lazy, so the query must execute inside this context.
    with many_small_files(lake.spark):
        return materialize(all_counts)
