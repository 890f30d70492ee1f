"""Partitioned file-based tables under a common root, with support for idempotent writes."""

import json
import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, lit
from pyspark.sql.types import StructType

from tickframe import filesystem
from tickframe.session import default_setting
from tickframe.sources.schemas import create_empty_df
from tickframe.sources.small_partitions import (
    NULL_PARTITION,
    overwrite_small_partitions,
    partition_value,
)
from tickframe.workspace import materialize, get_shared_folder

log = logging.getLogger(__name__)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_SPLITS_PER_TASK = 8
_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


@dataclass(frozen=True)
class Table:
    """A table definition: its path relative to the lake root, schema and storage layout.

    ``rebalance`` rebalances rows before a write, so small partitions get one file and large ones span many tasks.
    Disable it if the rows are already clustered by partition, or if each write targets a single directory.
    ``small_partitions`` marks a Parquet table partitioned by a single high-cardinality string column.
    """

    folder: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    rebalance: bool = True
    small_partitions: bool = False

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


RUN_LOG = Table(
    "reports/run_log",
    "step string, recorded_at timestamp, figures map<string, string>",
    format="json",
)


@dataclass(frozen=True)
class Lake:
    """A data lake at ``root``, any path or URI that Spark can write. Concurrent writes to a table are not supported."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Open the lake at ``root``, defaulting to a new lake in the cluster's shared directory."""
        return cls(
            spark, root or filesystem.make_unique_path(get_shared_folder(spark), "lake")
        )

    def path(self, table: Table) -> str:
        return filesystem.join(self.root, table.folder)

    def has(self, table: Table) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def has_folders(self, table: Table, column: str, value: str = "*") -> bool:
        """Return whether any top-level partition directory matches the ``column`` and ``value`` globs."""
        return filesystem.glob_exists(
            self.spark, filesystem.join(self.path(table), f"{column}={value}")
        )

    def partition_names(self, table: Table) -> list[str]:
        """List the first partition column's values as they appear in directory names, without opening any files."""
        dir_names = filesystem.glob_basenames(
            self.spark, filesystem.join(self.path(table), f"{table.partition_by[0]}=*")
        )
        return [dir_name.partition("=")[2] for dir_name in dir_names]

    def is_complete(self, table: Table) -> bool:
        """Return whether any write to the table has succeeded. A failed first write leaves only the directory."""
        return filesystem.exists(
            self.spark, filesystem.join(self.path(table), "_SUCCESS")
        )

    def written_at(self, table: Table) -> int:
        """Return the completion time of the last successful write in epoch milliseconds, or 0 if there is none."""
        return filesystem.get_latest_modification_time(
            self.spark, filesystem.join(self.path(table), "_SUCCESS")
        )

    def read(
        self, table: Table, with_files: bool = False, **options: str | bool
    ) -> DataFrame:
        """Read the table with its declared schema, including partition columns. A missing table reads as empty.

        ``with_files`` adds the ``uri`` and ``size_bytes`` of each row's source file. ``options`` are passed to
        the reader, e.g. ``multiLine`` for externally written JSON with one pretty-printed object per file.
        """
        if not self.has(table):
            return create_empty_df(
                self.spark,
                table.ddl + (", uri string, size_bytes bigint" if with_files else ""),
            )
        reader = self.spark.read.options(
            pathGlobFilter=f"*.{table.format}", mode="FAILFAST", **options
        )
        metadata_exprs = (
            ["_metadata.file_path AS uri", "_metadata.file_size AS size_bytes"]
            if with_files
            else []
        )
        # Parse values from file paths because Spark's partition discovery is quadratic in the number of partitions.
        path_columns = [
            key
            for key in table.partition_by
            if table.small_partitions and self.has_folders(table, key)
        ]
        columns = [
            partition_value(name).alias(name) if name in path_columns else name
            for name in table.schema.names
        ]
        # By default Spark runs one listing task per partition directory, which takes longer than reading the data.
        with default_setting(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            source_df = reader.load(
                self.path(table),
                table.format,
                table.ddl,
                recursiveFileLookup=bool(path_columns),
            )
        df = source_df.select(*columns, *map(expr, metadata_exprs))
        # Empty strings and nulls share a directory name. Partition keys are never null, so restore the empty string.
        fill_columns = [
            key
            for key in table.partition_by[:1]
            if self.has_folders(table, key, NULL_PARTITION)
        ]
        return df.fillna("", fill_columns) if fill_columns else df

    def read_partitions_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the partitions that may overlap with ``df``, pruning all others."""
        existing_df = self.read(table)
        for column, values in zip(
            table.partition_by, df.agg(*map(collect_set, table.partition_by)).first()
        ):
            existing_df = existing_df.where(col(column).isin(values))
        return existing_df

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""
        if table.small_partitions and (
            local_path := filesystem.resolve_local_path(self.spark, self.path(table))
        ):
            return overwrite_small_partitions(
                _align_to_schema(table, df), local_path, *table.partition_by
            )
        observation = Observation()
        observed_df = _align_to_schema(table, df).observe(
            observation, count("*").alias("rows")
        )
        self._save(table, observed_df, "overwrite", partitionOverwriteMode="static")
        return observation.get["rows"]

    def append(self, table: Table, df: DataFrame) -> None:
        self._save(table, _align_to_schema(table, df), "append")

    def append_new(
        self, table: Table, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append rows whose key is not already in their partition. Reads only the affected partitions' keys."""
        if self.has(table):
            df = df.join(
                self.read_partitions_of(table, df),
                [*key_columns, *table.partition_by],
                "left_anti",
            )
        self.append(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, also_clear: Collection = ()
    ) -> None:
        """Overwrite only the partitions present in ``df``, and truncate any others listed in ``also_clear``."""
        (column,) = table.partition_by
        if self.has_folders(table, "*") and not self.has_folders(table, column):
            raise ValueError(
                f"{self.path(table)} is not partitioned by {column}; rebuild it in that layout first."
            )
        observation = Observation()
        observed_df = _align_to_schema(table, df).observe(
            observation, collect_set(column).alias("values")
        )
        self._save(table, observed_df, "overwrite", partitionOverwriteMode="dynamic")
        for value in set(also_clear).difference(observation.get["values"]):
            partition_dir = filesystem.join(self.path(table), f"{column}={value}")
            if filesystem.exists(self.spark, partition_dir):
                create_empty_df(self.spark, table.ddl).drop(column).write.save(
                    partition_dir, table.format, "overwrite"
                )

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        key_columns: Sequence[str],
        deleted: Column | None = None,
    ) -> None:
        """Upsert rows by key and delete those matching ``deleted``. Rewrites only the affected partitions."""
        is_active = lit(True) if deleted is None else ~deleted
        if not self.has(table):
            self.append(table, changes.where(is_active))
            return
        changes = materialize(changes)
        (column,) = table.partition_by
        affected_partitions = collect_partition_values(changes, column)
        existing_df = self.read(table).where(col(column).isin(affected_partitions))
        unchanged_df = existing_df.join(
            changes,
            [existing_df[name].eqNullSafe(changes[name]) for name in key_columns],
            "left_anti",
        )
        self.replace_partitions(
            table,
            unchanged_df.union(changes.where(is_active).to(table.schema)),
            also_clear=affected_partitions,
        )

    def replace_rows(
        self, table: Table, df: DataFrame, key_columns: Sequence[str], stale: DataFrame
    ) -> None:
        """Upsert ``df`` and delete the ``stale`` rows, identified by their key and partition columns."""
        changes = df.unionByName(
            stale.withColumn("_stale", lit(True)), allowMissingColumns=True
        )
        self.upsert(table, changes, key_columns, deleted=col("_stale").isNotNull())

    def record(self, step: str, **figures) -> None:
        """Log a step's metrics and append them to ``RUN_LOG``."""
        log.info("%s: %s", step, figures)
        entry = {
            "step": step,
            "recorded_at": datetime.now(UTC).isoformat(),
            "figures": figures,
        }
        path = filesystem.make_unique_path(self.path(RUN_LOG), step)
        filesystem.write_text(
            self.spark, f"{path}.json", json.dumps(entry, default=str) + "\n"
        )

    def _save(self, table: Table, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.write.partitionBy(*table.partition_by).options(
            **_WRITE_OPTIONS[table.format], **options
        )
        # Per-file overhead dominates small writes, so prevent AQE from coalescing them into a single task.
        with default_setting(df.sparkSession, _MIN_PARTITION_SIZE_KEY, "16k"):
            writer.save(self.path(table), table.format, mode)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Configure scans executed in this context to list and read many partitions per task."""
    with default_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        with default_setting(spark, _FILE_OPEN_COST_KEY, "256k"):
            yield


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of small files to several splits per task, for queries executed outside ``many_small_files``.

    Spark assumes a 4 MB open cost per file, so it would otherwise run a task and write a file per few thousand rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(df.rdd.getNumPartitions() // _SPLITS_PER_TASK, 2 * parallelism)
    )


def collect_partition_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a date or bucket column, whose cardinality doesn't grow with the row count."""
    return set(df.agg(collect_set(column)).first()[0])


def _align_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table schema, filling missing columns with null, and rebalance it if configured."""
    aligned_df = df.to(table.schema)
    return (
        aligned_df.hint("rebalance", *table.partition_by)
        if table.rebalance
        else aligned_df
    )
