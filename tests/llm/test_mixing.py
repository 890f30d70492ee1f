import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import documents
from tickframe.llm.mixing import mix_sources, plan_mix
from tickframe.llm.queries import source_mix


def test_targets_follow_weights_and_redistribute_excess_from_capped_sources(spark):
    sizes = {"B": 10, "a": 70, "z": 500, "é": 300, None: 120}
    docs = documents(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    # B is capped at 30, leaving 970 words to allocate by the weights 2, 1, 5 and 2.
    assert [
        target for _, target in to_sorted_tuples(plan_mix(docs), "doc_id", "target")
    ] == [30, 194, 97, 485, 194]
    # Doubling the word budget also caps source a, then the null source, and finally é.
    assert [
        target
        for _, target in to_sorted_tuples(plan_mix(docs, share=2), "doc_id", "target")
    ] == [30, 210, 500, 900, 360]


def test_deep_tree_sampling_meets_targets_without_bias_regardless_of_partitioning(
    spark, no_broadcasts
):
    rng = random.Random(3)
    rows = [
        (doc_id, "w\t" * rng.choice([1, 5, 40]), "hot" if doc_id % 4 else "cold")
        for doc_id in range(6_000)
    ]
    plan = plan_mix(documents(spark, rows), {"hot": 1, "cold": 2}, fan_in=16)
    target_error = F.abs(F.sum(col("size") * col("copies")) - first("target"))
    assert all(
        error <= 20
        for _, error in to_sorted_tuples(plan.groupBy("source").agg(target_error))
    )
    residual = col("copies") - col("target") / col("source_size")
    for *_, bias, max_error in to_sorted_tuples(
        plan.groupBy("source", "size").agg(avg(residual), F.max(F.abs(residual)))
    ):
        assert abs(bias) < 0.06 and max_error < 1
    repartitioned_plan = plan_mix(
        documents(spark, rows[::-1]).repartition(5), {"hot": 1, "cold": 2}, fan_in=16
    )
    assert to_sorted_tuples(repartitioned_plan, "doc_id", "copies") == to_sorted_tuples(
        plan, "doc_id", "copies"
    )


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "b"),
        (None, "x\u00a0y z", None),
        (3, "v w", None),
        (3, "v w", None),
    ]
    docs = documents(spark, [*rows, (4, "w " * 300_000, "unwanted")])
    mixed = mix_sources(docs, {"a": 1, "b": 1, None: 1})
    assert mixed.columns == docs.columns
    assert Counter(to_sorted_tuples(mixed, "doc_id", "copies")) == {
        (None, "mine"): 3,
        (3, "mine"): 6,
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).isEmpty()


def test_generated_sources_meet_targets_within_tolerance(spark, sample_dir):
    mix = source_mix(spark, sample_dir)
    source_totals = to_sorted_tuples(
        mix.groupBy("source").agg(F.sum("taken"), first("target"), F.sum("size"))
    )
    assert all(
        sampled == pytest.approx(target, rel=0.05)
        for _, sampled, target, _ in source_totals
    )
    assert sum(target - size for *_, target, size in source_totals) == pytest.approx(
        0, abs=1e-6
    )
    assert mix.where("taken > 3 * size").isEmpty()
