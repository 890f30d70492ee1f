"""Connected components of verified matches within candidate buckets, with handling for skewed buckets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickframe.llm.batches import limit_arrow_batch_size
from tickframe.llm.union_find import connected_components
from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize

DataFrameTransform = Callable[[DataFrame], DataFrame]


def find_bucket_components(
    entries: DataFrame,
    find_edges: DataFrameTransform,
    block_weight: int,
    merge_blocks: DataFrameTransform = lambda blocks: blocks,
) -> DataFrame:
    """Return ``node`` and ``component`` for every member with an edge to another member of one of its buckets.

    ``entries`` has the columns ``bucket``, ``member`` (long) and ``weight``, and must be cheap to rescan.
    ``find_edges`` receives rows of ``bucket`` and a ``members`` array whose total weight is at most about two blocks.
    It returns enough ``src``/``dst`` edges to preserve connectivity within each array. ``merge_blocks`` may first
    replace overlapping blocks with their union.

    A bucket that exceeds ``block_weight`` is first searched block by block, which takes linear time and connects large
    clusters of near-duplicates. Members outside its largest component are then compared with all of its blocks. The
    result matches an all-pairs comparison, without recomparing members already known to be connected.
    """
    block_counts = entries.groupBy("bucket").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    sized_entries = lookup_join(
        entries, block_counts.where("blocks > 1"), ["bucket"], ["member"], "left"
    ).fillna(1, ["blocks"])
    components = connected_components(
        _materialize_links(
            find_edges(
                merge_blocks(_collect_bucket_members(sized_entries, _block("blocks")))
            )
        )
    )
    skewed_entries = sized_entries.where("blocks > 1")
    if skewed_entries.isEmpty():
        return components
    labeled_entries = skewed_entries.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    )
    labeled_entries = materialize(
        labeled_entries.withColumn("component", coalesce("component", "member"))
    )
    cross_block_edges = _materialize_links(
        find_edges(_get_unresolved_block_pairs(labeled_entries, block_weight))
    )
    return connected_components(cross_block_edges.union(components))


def _materialize_links(edges: DataFrame) -> DataFrame:
    """Materialize edges with small Arrow batches, in a separate job so each task needs only one Python worker."""
    with limit_arrow_batch_size(edges.sparkSession):
        return materialize(edges)


def _block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("bucket", "member"), col(num_blocks_col))


def _collect_bucket_members(entries: DataFrame, partition_key: Column) -> DataFrame:
    partitioned = entries.select(
        "bucket", "member", partition_key.alias("part")
    ).repartition("bucket", "part")
    groups = partitioned.groupBy("bucket", "part").agg(
        sort_array(collect_list("member")).alias("members")
    )
    return groups.where(size("members") > 1).drop("part")


def _get_unresolved_block_pairs(
    labeled_entries: DataFrame, block_weight: int
) -> DataFrame:
    """Pair each block outside its bucket's largest component with every other block in that bucket."""
    component_weights = labeled_entries.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_layout = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component")).component.alias("largest"),
        ceil(F.max("weight") / block_weight).alias("inside"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outside"),
    )
    is_in_largest = col("component") == col("largest")
    num_outside_blocks = col("outside")
    block_id = when(is_in_largest, num_outside_blocks + _block("inside")).otherwise(
        _block("outside")
    )
    max_partner_id = (
        when(is_in_largest, num_outside_blocks).otherwise(
            num_outside_blocks + col("inside")
        )
        - 1
    )
    paired_entries = (
        lookup_join(
            labeled_entries,
            block_layout.where(num_outside_blocks > 0),
            ["bucket"],
            ["member"],
        )
        .select(
            "bucket",
            "member",
            block_id.alias("own"),
            explode(sequence(lit(0), max_partner_id)).alias("partner"),
        )
        .where("own != partner")
    )
    return _collect_bucket_members(
        paired_entries, struct(least("own", "partner"), greatest("own", "partner"))
    )
