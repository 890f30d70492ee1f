"""Range-partition ordered groups that are too large for one task into consecutive segments.

Group sizes are checked first, and nothing is split unless a group exceeds the limit. Split points are sampled by
hashing the sort key, so segment assignment is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickframe.functions.evaluation import evaluate_once
from tickframe.workspace import materialize

MAX_GROUP_ROWS_SETTING = "spark.tickframe.maxGroupRows"

SEGMENT = "_segment"
LAST_SEGMENT = "_last_segment"

# The default split threshold is twice the average row count per core, clamped to this range.
GROUP_ROWS_RANGE = (250_000, 4_000_000)
# Approximate cap on segments per table, enforced by growing the segments. Bounds broadcasts of per-segment data.
MAX_SEGMENTS = 250_000

_SEGMENTS_PER_LIMIT = 8
_SAMPLES_PER_SEGMENT = 16


def split_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unsplit groups, and the segmented groups (if any) with ``SEGMENT`` and ``LAST_SEGMENT`` added.

    Segmented rows are materialized. This also discards any partitioning by key, which would keep a group in one task.
    """
    largest_group_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    limit = get_max_group_rows(df.sparkSession, total_rows or 0)
    if not total_rows or largest_group_rows <= limit:
        return df, None
    segment_rows = max(limit // _SEGMENTS_PER_LIMIT, 1)
    max_splits = 2 * largest_group_rows // segment_rows
    split_points = materialize(
        _compute_split_points(df, keys, order_by, segment_rows, max_splits)
    )
    unsplit = df.join(
        broadcast(split_points.select(*keys)), list(keys), "left_anti"
    ).select(*df.columns)
    return unsplit, materialize(
        _assign_segments(df, split_points, keys, order_by, max_splits)
    )


def get_max_group_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a group is split, for a table with ``total_rows`` rows."""
    lower_bound, upper_bound = GROUP_ROWS_RANGE
    default_limit = min(
        max(2 * total_rows // spark.sparkContext.defaultParallelism, lower_bound),
        upper_bound,
    )
    limit = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, None) or default_limit)
    return max(limit, total_rows * _SEGMENTS_PER_LIMIT // MAX_SEGMENTS)


def _compute_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segment_rows: int,
    max_splits: int,
) -> DataFrame:
    """Return one row per large group with the sorted lower bounds of all its segments except the first.

    The choice of split points doesn't affect results. Oversampling and taking every n-th row only balances segments.
    """
    rows_per_sample = max(segment_rows // _SAMPLES_PER_SEGMENT, 1)
    sample_number = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    split_number = col("_sample_no") / (segment_rows // rows_per_sample)
    return (
        df.where(xxhash64(*order_by) % rows_per_sample == 0)
        .withColumn("_sample_no", sample_number)
        .where((split_number % 1 == 0) & (split_number <= max_splits))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts"))
        .withColumn(LAST_SEGMENT, size("_cuts"))
        .where(col(LAST_SEGMENT) >= _SEGMENTS_PER_LIMIT // 2)
    )


def _assign_segments(
    df: DataFrame,
    split_points: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_splits: int,
) -> DataFrame:
    """Assign each row a segment index by binary searching its group's split points in generated code."""
    segment = col(SEGMENT)
    df = df.join(broadcast(split_points), list(keys)).withColumn(SEGMENT, lit(0))
    for step in (2**bit for bit in reversed(range(max_splits.bit_length()))):
        at_or_after_split = get("_cuts", segment + (step - 1)) <= struct(*order_by)
        df = df.withColumn(
            SEGMENT, when(at_or_after_split, segment + step).otherwise(segment)
        )
    # Prevent inlining: as a single expression, the search would triple in size with every step.
    return df.drop("_cuts").withColumn(SEGMENT, evaluate_once(segment))
