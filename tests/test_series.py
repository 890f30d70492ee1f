"""Test that operations on segmented groups match a plain Python loop over each unsplit group."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, lead, spark_partition_id

from tests.building import frame, override_max_group_rows, setting
from tests.comparing import assert_same_rows, to_records, to_sorted_tuples
from tickframe.operators.asof import asof_join
from tickframe.operators.lookup import lookup_join
from tickframe.operators.ranking import latest_per_group, with_row_number, top_k
from tickframe.operators.segments import SEGMENT
from tickframe.operators.series import Series
from tickframe.workspace import materialize

SCHEMA = "key string, time int, id int, value int"


def make_random_rows(seed: int, group_sizes: dict[str, int]) -> list[dict]:
    """Generate rows with many duplicate times, some null times and mostly null values."""
    rng = random.Random(seed)
    keys = list(Counter(group_sizes).elements())
    rng.shuffle(keys)
    return [
        {
            "key": key,
            "time": rng.choice([None, *range(20)]),
            "id": i,
            "value": rng.choice([None] * 9 + [i]),
        }
        for i, key in enumerate(keys)
    ]


ROWS = make_random_rows(1, {"hot": 700, "warm": 90, "cold": 12, "single": 1})


def position_of(row: dict) -> tuple:
    return (-1 if row["time"] is None else row["time"], row["id"])


def sort_and_group_rows(rows: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: (row["key"], position_of(row)))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row["key"])]


@pytest.fixture
def series(spark, cut_groups) -> Series:
    series = Series.of(frame(spark, ROWS, SCHEMA), ["key"], ["time", "id"])
    assert series.cut is not None
    return series


def neighbors(window):
    return {
        "behind": F.sum("id").over(window.rowsBetween(-12, 0)),
        "ahead": lead("id", 9).over(window),
    }


def with_expected_window_values(rows: list[dict]) -> list[dict]:
    return [
        {
            **row,
            "behind": sum(
                window_row["id"] for window_row in group[max(i - 12, 0) : i + 1]
            ),
            "ahead": group[i + 9]["id"] if i + 9 < len(group) else None,
        }
        for group in sort_and_group_rows(rows)
        for i, row in enumerate(group)
    ]


def test_rolling_window_spans_multiple_short_segments(series):
    assert_same_rows(
        series.rolling(neighbors, before=12, after=9).to_frame(),
        with_expected_window_values(ROWS),
    )


def test_rolling_window_spans_segments_emptied_by_filter(series):
    actual = (
        series.where("value IS NOT NULL")
        .rolling(neighbors, before=12, after=9)
        .to_frame()
    )
    assert_same_rows(
        actual,
        with_expected_window_values([row for row in ROWS if row["value"] is not None]),
    )


def test_cumulative_values_carry_across_segments(series):
    expected = []
    for group in sort_and_group_rows(ROWS):
        total, last_non_null = 0, None
        for row_number, row in enumerate(group, 1):
            total = total + row["id"]
            last_non_null = last_non_null if row["value"] is None else row["value"]
            expected.append(
                {**row, "number": row_number, "total": total, "known": last_non_null}
            )
    actual = (
        series.numbered("number")
        .running_total("total", col("id"))
        .carry_forward("known", col("value"))
    )
    assert_same_rows(actual.to_frame(), expected)


def test_splits_only_hot_key_into_even_segments_when_times_are_identical(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 500 + 1) AS key", "7 AS time", "id"
    )
    with override_max_group_rows(spark, 2_000):
        series = Series.of(df, ["key"], ["time", "id"])
    segment_sizes = to_sorted_tuples(series.cut.groupBy("key", SEGMENT).count())
    assert max(size for _, _, size in segment_sizes) <= 2_000
    assert {key for key, _, _ in segment_sizes} == {
        0
    } and series.whole.count() == 60_000


def test_group_splitting_scales_to_large_segment_counts(spark):
    with override_max_group_rows(spark, 8):
        series = Series.of(
            spark.range(1, 100_001).selectExpr("id DIV 1000000 AS key", "id"),
            ["key"],
            ["id"],
        )
    result = series.rolling(
        lambda window: {"behind": lag("id", 1, 0).over(window)}, before=1
    ).numbered("number")
    is_correct = (col("number") == col("id")) & (col("behind") == col("id") - 1)
    assert to_sorted_tuples(result.cut.agg(count_if(is_correct), F.max(SEGMENT))) == [
        (100_000, 100_000)
    ]


def test_segments_are_independent_of_input_partitioning(spark, series):
    repartitioned = Series.of(
        frame(spark, ROWS[::-1], SCHEMA).repartition(3), ["key"], ["time", "id"]
    )
    assert_same_rows(repartitioned.cut, series.cut)


@pytest.mark.parametrize(
    ("key", "is_cut"), [("id % 1000", False), ("IF(id % 10 = 0, id % 1000, -1)", True)]
)
def test_splits_only_oversized_groups_regardless_of_file_size(spark, key, is_cut):
    materialized_df = materialize(
        spark.range(5_000_000).selectExpr(
            f"{key} AS key", "id DIV 2000 AS day", "id % 2000 AS id"
        )
    )
    assert (
        Series.of(materialized_df, ["key"], ["day", "id"]).cut is not None
    ) == is_cut


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_join_matches_plain_join_and_distributes_hot_key(
    spark, no_broadcasts, how
):
    df = frame(spark, ROWS, SCHEMA)
    lookup_df = frame(
        spark, [("hot", 1), ("cold", 2), (None, 3)], "key string, fact int"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined = to_records(
            lookup_join(df, lookup_df, ["key"], ["id"], how).withColumn(
                "task", spark_partition_id()
            )
        )
    assert max(Counter(row.pop("task") for row in joined).values()) < 400
    assert_same_rows(joined, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("per", [[], ["key"]])
def test_row_numbers_are_consecutive_and_ordered_across_segments(
    spark, cut_groups, per
):
    row_counts, expected = Counter(), []
    for row in sorted(ROWS, key=lambda row: (position_of(row)[0], -row["id"])):
        group_key = row["key"] if per else None
        row_counts[group_key] += 1
        expected.append({**row, "position": row_counts[group_key]})
    assert_same_rows(
        with_row_number(frame(spark, ROWS, SCHEMA), ["time", -col("id")], per), expected
    )


def test_top_k_and_latest_per_group_select_entire_rows(spark):
    df = frame(
        spark,
        [("a", 1, 1, 10), ("a", 2, 2, None), ("a", 2, 0, 30), ("b", 1, 3, 40)],
        SCHEMA,
    )
    assert to_sorted_tuples(
        latest_per_group(df, ["key"], ["time", "id"], ["id", "value"])
    ) == [("a", 2, None), ("b", 3, 40)]
    assert to_sorted_tuples(
        top_k(df, 2, [desc("time"), "id"], ["key"]), "id", "position"
    ) == [(0, 1), (2, 2), (3, 1)]


def test_asof_join_finds_latest_state_at_or_before_each_probe(spark, cut_groups):
    probes = [
        row
        for row in make_random_rows(2, {"hot": 300, "cold": 20, "unknown": 3})
        if row["time"] is not None
    ]
    states = [row for row in ROWS if row["value"] is not None]
    probes_df = frame(spark, probes, SCHEMA).selectExpr(
        "key", "time AS asked_at", "id AS probe"
    )
    joined = to_records(
        asof_join(
            probes_df,
            frame(spark, states, SCHEMA),
            "key",
            ["asked_at", "probe"],
            ["time", "id"],
        )
    )

    def get_expected_value(probe):
        candidates = [
            state
            for state in states
            if state["key"] == probe["key"] and position_of(state)[0] <= probe["time"]
        ]
        return max(candidates, key=position_of)["value"] if candidates else None

    assert len(joined) == len(probes)
    assert {row["probe"]: row["value"] for row in joined} == {
        probe["id"]: get_expected_value(probe) for probe in probes
    }
