"""Read and write Parquet tables with a large number of small partitions.

On a mounted file system, Hadoop without its native library spawns three ``chmod`` processes per partition, which takes
far longer than writing the data. To avoid this, Spark groups the rows and each task writes its partitions with Arrow.
"""

import os
import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from tickframe import filesystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_BATCHES_PER_ROW_GROUP = 16
_BUFFER_BYTES = 65_536
_PARQUET_OPTIONS = {
    "compression": "snappy",
    "use_dictionary": False,
    "store_schema": False,
}

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def overwrite_small_partitions(df: DataFrame, table_dir: str, column: str) -> int:
    """Overwrite the table in the mounted ``table_dir``, partitioned by the string ``column``, and return the row count.

    Each task attempt writes to its own staging directory. The existing table is kept until all tasks finish, and only
    the attempts that Spark accepted are committed.
    """
    spark = df.sparkSession
    with filesystem.temporary_folder(
        spark, f"file:{os.path.dirname(table_dir)}"
    ) as staging:
        write_batches = partial(_write_attempt, staging.removeprefix("file:"), column)
        attempts = (
            df.sortWithinPartitions(column)
            .mapInArrow(write_batches, "folder string, rows bigint")
            .collect()
        )
        truncate_writer = (
            df.limit(0).write.partitionBy(column).option(_SUCCESS_MARKER_KEY, False)
        )
        truncate_writer.save(
            f"file:{table_dir}", "parquet", "overwrite", partitionOverwriteMode="static"
        )
        for attempt in attempts:
            _commit_attempt(attempt.folder, table_dir)
    filesystem.write_text(spark, f"file:{table_dir}/_SUCCESS", "")
    return sum(attempt.rows for attempt in attempts)


def partition_value(column: str) -> Column:
    """Extract the partition value from each row's file path. Filtering on it prunes files without opening them."""
    dir_name = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    raw_value = substr(dir_name, lit(len(column) + 2))
    # The value is escaped twice: first as a directory name, then as part of a URI.
    decoded_value = _unescape_path(_unescape_path(raw_value))
    return (
        when(raw_value.contains("%"), decoded_value)
        .when(raw_value == NULL_PARTITION, "")
        .otherwise(raw_value)
    )


def _unescape_path(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _write_attempt(
    staging: str, column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per value of ``column`` and yield a single row with the attempt directory and row count."""
    attempt_id, row_count = uuid.uuid4().hex, 0
    os.mkdir(attempt_dir := os.path.join(staging, attempt_id))
    for value, runs in groupby(
        _split_batches_by_partition(batches, column), itemgetter(0)
    ):
        os.makedirs(
            partition_dir := os.path.join(
                attempt_dir, _format_partition_folder(column, value)
            ),
            exist_ok=True,
        )
        row_count += _write_file(
            f"{partition_dir}/part-{attempt_id}.snappy.parquet",
            map(itemgetter(1), runs),
        )
    yield pa.RecordBatch.from_pydict({"folder": [attempt_dir], "rows": [row_count]})


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the value and remaining columns for each run of equal ``column`` values. Nulls become empty strings."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column].fill_null(""))
        data_batch = batch.drop_columns(column)
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield value, data_batch.slice(start, end - start)


def _format_partition_folder(column: str, value: str) -> str:
    escaped_value = _ESCAPED_IN_FOLDER_NAMES.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped_value or NULL_PARTITION}"


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> int:
    row_count = 0
    row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))
    with (
        pa.output_stream(path, compression=None, buffer_size=_BUFFER_BYTES) as file,
        pq.ParquetWriter(
            file, row_group[0].schema, write_page_checksum=True, **_PARQUET_OPTIONS
        ) as writer,
    ):
        while row_group:
            writer.write_table(pa.Table.from_batches(row_group))
            row_count += sum(map(len, row_group))
            row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))
    return row_count


def _commit_attempt(source_dir: str, target_dir: str) -> None:
    """Move a task attempt's output into the table, merging directories since a large partition spans several tasks."""
    for name in os.listdir(source_dir):
        source = os.path.join(source_dir, name)
        target = os.path.join(target_dir, name)
        if os.path.isdir(target):
            _commit_attempt(source, target)
        else:
            os.rename(source, target)
