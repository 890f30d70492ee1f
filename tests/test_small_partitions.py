"""Test the contents and per-partition overhead of the symbol-partitioned feature table."""

import os
import uuid
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tests.building import (
    list_data_files,
    frame,
    override_max_group_rows,
    append_input_files,
    make_quote_series,
    setting,
)
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tickframe import filesystem
from tickframe.operators.features import ml_features
from tickframe.plans.rebuild import rebuild_analytics, register_analytics
from tickframe.queries.analytics import FEATURES_SQL, ml_features_job
from tickframe.sources.lake import Lake
from tickframe.sources.tables import ML_FEATURES

# Synthetic symbols that need escaping in directory names or URIs, or could be inferred as non-string types.
EDGE_CASE_SYMBOLS = [
    "",
    "0093107",
    "1e3",
    "VXUQ/W",
    "A+B C",
    "%2F+",
    "..",
    "ÄÖ 株",
    "".join(map(chr, range(1, 128))),
]


def make_nine_quotes_per_symbol(symbols) -> list[dict]:
    return [
        row
        for i, symbol in enumerate(symbols)
        for row in make_quote_series(symbol, range(1, 10), 10 * i)
    ]


def get_max_tasks_per_stage(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def test_writes_one_file_per_symbol_matching_spark_writer_partitions_and_rows(
    spark, lake, tmp_path
):
    features_df = ml_features(
        frame(spark, make_nine_quotes_per_symbol(EDGE_CASE_SYMBOLS), "stock_quotes")
    )
    reference_lake = Lake(spark, str(tmp_path / "plain"))
    assert reference_lake.overwrite(
        replace(ML_FEATURES, small_partitions=False), features_df
    ) == 2 * len(EDGE_CASE_SYMBOLS)
    assert lake.overwrite(ML_FEATURES, features_df) == 2 * len(EDGE_CASE_SYMBOLS)

    table_dir = Path(lake.path(ML_FEATURES))
    reference_dir = Path(reference_lake.path(ML_FEATURES))
    partition_names = sorted(path.parent.name for path in table_dir.glob("*/*"))
    assert partition_names == sorted(
        path.name for path in reference_dir.glob("symbol=*")
    )
    actual = spark.read.parquet(str(table_dir))
    expected = spark.read.parquet(str(reference_dir))
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)
    assert lake.is_complete(ML_FEATURES)


@pytest.mark.parametrize("limit", [100, 10_000])
def test_symbol_can_span_batches_row_groups_and_tasks(spark, lake, limit):
    quotes_df = frame(
        spark,
        make_quote_series("HOT", range(1, 600), 100)
        + make_nine_quotes_per_symbol(["A", "Z"]),
        "stock_quotes",
    )
    with override_max_group_rows(spark, limit), setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7
    ):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            assert lake.overwrite(ML_FEATURES, ml_features(quotes_df)) == 596
    assert_same_rows(
        lake.read(ML_FEATURES), ml_features(quotes_df).to(ML_FEATURES.schema)
    )


def test_overwrite_preserves_table_on_failure_and_fully_replaces_it_on_success(
    spark, tmp_path
):
    lake = Lake(spark, f"file://{tmp_path}/a lake%20")
    features_df = ml_features(
        frame(spark, make_nine_quotes_per_symbol(["A", "B"]), "stock_quotes")
    )
    lake.overwrite(ML_FEATURES, features_df)
    files_before = list_data_files(tmp_path)
    with pytest.raises(Exception, match="bad price"):
        lake.overwrite(
            ML_FEATURES,
            features_df.withColumn("price", raise_error("bad price").cast("double")),
        )
    assert list_data_files(tmp_path) == files_before

    assert lake.overwrite(ML_FEATURES, features_df.where("symbol = 'B'")) == 2
    assert to_sorted_tuples(lake.read(ML_FEATURES), "symbol") == [("B",), ("B",)]
    assert lake.overwrite(ML_FEATURES, features_df.where("price < 0")) == 0
    assert lake.read(ML_FEATURES).isEmpty() and lake.is_complete(ML_FEATURES)
    assert os.listdir(tmp_path / "a lake%20" / "analytics") == ["ml_features"]


def test_resolve_local_path_returns_none_for_remote_filesystem(spark, monkeypatch):
    assert filesystem.resolve_local_path(spark, "file:///data/a lake") == "/data/a lake"
    monkeypatch.setattr(
        filesystem, "qualified", lambda spark, path: f"hdfs://cluster{path}"
    )
    assert filesystem.resolve_local_path(spark, "/data/lake") is None


def test_counting_registered_partitions_avoids_one_task_per_symbol(spark, lake):
    symbols = [
        f"S{i}" for i in range(40 * spark.sparkContext.defaultParallelism)
    ] + EDGE_CASE_SYMBOLS
    rebuild_analytics(
        lake,
        frame(spark, make_nine_quotes_per_symbol(symbols), "stock_quotes"),
        feature_layout="symbol",
    )

    def register_and_check_counts():
        counts_df = register_analytics(lake, "many_symbols").where(
            "table_name = 'ml_features'"
        )
        assert to_sorted_tuples(counts_df, "partition_value", "row_count") == [
            (symbol, 2) for symbol in sorted(symbols)
        ]

    assert get_max_tasks_per_stage(spark, register_and_check_counts) < len(symbols) / 4


def test_read_skips_partition_discovery_and_symbol_filter_prunes_files(
    spark, lake, capsys
):
    features_df = ml_features(
        frame(
            spark,
            make_nine_quotes_per_symbol([*EDGE_CASE_SYMBOLS, "DAMAGED"]),
            "stock_quotes",
        )
    )
    lake.overwrite(ML_FEATURES, features_df)
    assert_same_rows(lake.read(ML_FEATURES), features_df.to(ML_FEATURES.schema))
    assert (
        lake.read(ML_FEATURES, with_files=True).select("uri").distinct().count()
        == len(EDGE_CASE_SYMBOLS) + 1
    )
    lake.read(ML_FEATURES).where("symbol = '1e3'").explain()
    assert "PartitionFilters: []" in capsys.readouterr().out

    (corrupt_file,) = Path(lake.path(ML_FEATURES), "symbol=DAMAGED").glob("part-*")
    # Deliberately corrupt the file so that any scan that opens it fails.
    corrupt_file.write_bytes(b"not a Parquet file")
    stored_df = lake.read(ML_FEATURES)
    for symbol in EDGE_CASE_SYMBOLS:
        assert to_sorted_tuples(
            stored_df.where(col("symbol") == symbol), "symbol", "price"
        ) == [(symbol, 8), (symbol, 9)]


def test_feature_job_reads_multiple_symbols_per_task(spark, lake, tmp_path):
    symbols = [f"S{i}" for i in range(64 * spark.sparkContext.defaultParallelism)]
    data_dir = append_input_files(
        tmp_path / "data", stock_quotes=make_nine_quotes_per_symbol(symbols)
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16m"):
        features_df = ml_features_job(spark, data_dir, lake.root)
        assert features_df.rdd.getNumPartitions() <= len(symbols) / 16
        assert_same_rows(features_df, run_sql(FEATURES_SQL, data_dir))
    assert sorted(lake.partition_names(ML_FEATURES)) == sorted(symbols)
