"""Helpers for running streaming queries that merge micro-batches into a lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickframe import filesystem
from tickframe.sources.lake import Lake, Table, collect_partition_values
from tickframe.workspace import materialize, scratch_scope

# A log partition is compacted once it has this many files smaller than _SMALL_FILE_BYTES.
MAX_SMALL_FILES = 16
_SMALL_FILE_BYTES = 4 * 2**20


def get_stream_folder(name: str) -> str:
    """Return the folder for a stream's checkpoint and internal tables, relative to the lake root."""
    return f"streams/{name}"


def log_batch(
    lake: Lake, folder: str, batch: DataFrame, batch_id: int, partition_column: str
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to a log partitioned by ``partition_column``, and return the full log and the batch's rows.

    Only the batch's partitions are scanned. Any that contain rows from a previous attempt at this batch, or too many
    small files, are rewritten before the append.
    """
    rows = materialize(batch.withColumn("batch_id", lit(batch_id).cast("long")))
    log_table = Table(
        get_stream_folder(folder), rows.schema.toNullable().toDDL(), (partition_column,)
    )
    if lake.has(log_table):
        stored_rows = lake.read(log_table, with_files=True)
        small_file_count = count_distinct(
            when(col("size_bytes") < _SMALL_FILE_BYTES, col("uri"))
        )
        needs_rewrite = (F.max("batch_id") >= batch_id) | (
            small_file_count >= MAX_SMALL_FILES
        )
        affected_partitions = stored_rows.where(
            col(partition_column).isin(collect_partition_values(rows, partition_column))
        ).groupBy(partition_column)
        if partitions_to_rewrite := collect_partition_values(
            affected_partitions.agg(needs_rewrite.alias("is_untidy")).where(
                "is_untidy"
            ),
            partition_column,
        ):
            retained_rows = stored_rows.where(
                col(partition_column).isin(partitions_to_rewrite)
                & (col("batch_id") < batch_id)
            )
            lake.replace_partitions(
                log_table, retained_rows, also_clear=partitions_to_rewrite
            )
    lake.append(log_table, rows)
    return lake.read(log_table), rows


def ensure_bucket_count(lake: Lake, name: str, key_buckets: int) -> None:
    """Record a stream's bucket count on first start and reject changes, which would hash keys to the wrong buckets."""
    marker_prefix = filesystem.join(lake.root, get_stream_folder(name), "key_buckets=")
    existing_markers = filesystem.glob_basenames(lake.spark, f"{marker_prefix}*")
    if not existing_markers:
        filesystem.write_text(lake.spark, f"{marker_prefix}{key_buckets}", "")
    elif existing_markers != [f"key_buckets={key_buckets}"]:
        raise ValueError(
            f"The stream {name} was started with {existing_markers[0]}. Keep that, or start it in a new lake."
        )


def start_stream(
    rows: DataFrame,
    lake: Lake,
    name: str,
    merge_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``merge_batch`` on each micro-batch, every ``interval`` or, if unset, until available files are processed.

    On restart, the stream resumes from its checkpoint in the lake and Spark replays any interrupted batch, so
    ``merge_batch`` must be idempotent.
    """

    def merge_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            merge_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(merge_batch_with_cleanup)
        .option(
            "checkpointLocation",
            filesystem.join(lake.root, get_stream_folder(name), "checkpoint"),
        )
        .trigger(**trigger)
        .start()
    )
