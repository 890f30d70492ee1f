"""Tests for physical query plans and the storage of intermediate results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.building import override_max_group_rows
from tickframe import presets
from tickframe.operators.features import ml_features
from tickframe.queries import forum, quotes, reports, signals, trending
from tickframe.session import default_setting
from tickframe.sources.analytics import open_analytics
from tickframe.sources.inputs import Inputs
from tickframe.sources.scans import Scans
from tickframe.sources.tables import DAILY_STATS
from tickframe.workspace import (
    materialize_with_cleanup,
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_all_features_share_one_shuffle_and_one_sort(spark, small_dir, plan_of):
    plan = plan_of(ml_features(Inputs(spark, small_dir).quotes()))
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)


def test_signals_reuse_feature_shuffle_and_prune_columns(spark, small_dir, plan_of):
    plan = plan_of(signals.signal_history(spark, small_dir))
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)
    assert (
        "ReadSchema: struct<quote_id:bigint,symbol:string,quoted_at:timestamp_ntz,price:double>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [signals.signal_history, signals.signal_forward_returns, reports.trend_spells],
)
def test_chained_windows_over_split_groups_scan_quotes_and_segments_once(
    spark, sample_dir, plan_of, query
):
    with override_max_group_rows(spark, 1_000):
        plan = plan_of(query(spark, sample_dir))
    assert plan.count("stock_quotes.parquet]") == 1
    assert len(re.findall(r"ReadSchema: .*_segment:int>", plan)) == 1


def test_skewed_watchlist_symbol_spans_partitions_without_broadcast_or_aqe(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    with override_max_group_rows(session, 1_000):
        features_df = (
            open_analytics(session, sample_dir)
            .of_symbols(Inputs(session, sample_dir).watchlist())
            .features()
        )
    partitions_df = features_df.select(
        "symbol", spark_partition_id().alias("task")
    ).where("symbol = 'ZQVA'")
    assert partitions_df.distinct().count() >= 4


def test_trending_history_reads_only_scans_for_requested_days(
    spark, small_dir, plan_of
):
    plan = plan_of(
        Scans.of(Inputs(spark, small_dir)).last_of_each_day(2).by_community()
    )
    assert plan.count("In(scan_at, [2025-03-27T22:00,2025-03-28T22:00])") == 2
    assert "In(scan_at, [2025-03-22T22:00," in plan_of(
        trending.trending_history(spark, small_dir)
    )


def test_symbol_and_date_filters_are_pushed_down(spark, small_dir, lake, plan_of):
    assert "EqualTo(symbol,ZQVA)" in plan_of(presets.price_ma_series(spark, small_dir))
    recent_df = presets.recent_daily_stats(spark, small_dir)
    assert "GreaterThanOrEqual(quoted_at,2025-03-21T00:00)" in plan_of(recent_df)
    lake.overwrite(DAILY_STATS, recent_df)
    assert "PartitionFilters: [isnotnull(date" in plan_of(
        presets.recent_daily_stats(spark, small_dir, lake.root)
    )


@pytest.mark.parametrize(
    "query",
    [
        forum.scan_mentions,
        quotes.latest_quotes,
        quotes.quote_coverage_gaps,
        signals.evening_signal_replay,
        signals.signals_by_profile,
        trending.trending_history,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert not [
        node for node in ("Cartesian", "NestedLoop", "Python", "Pandas") if node in plan
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert scoped_df.count() == 5
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    paths_before = set(Path(get_shared_folder(spark)).glob("*/table-*"))
    assert (
        materialize_with_cleanup(
            spark, lambda: materialize(materialize(spark.range(9)).where("id < 4"))
        ).count()
        == 4
    )
    assert (
        len(set(Path(get_shared_folder(spark)).glob("*/table-*")) - paths_before) == 1
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_default_setting_resets_on_exit_and_preserves_user_config(spark):
    session = spark.newSession()
    key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(session, key, 5):
        with default_setting(session, key, 5):
            pass
        assert session.conf.get(key) == "5"
    assert session.conf.get(key, None) is None
    session.conf.set(key, 9)
    with default_setting(session, key, 5):
        assert session.conf.get(key) == "9"
    assert session.conf.get(key) == "9"
