import math

import numpy as np
import pytest

from tests.building import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import with_conflicting_columns
from tickframe.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tickframe.llm.neighbors import SearchConfig, find_nearest_neighbors
from tickframe.llm.queries import embedding_neighbors, read_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k with every 20th vector as a query, asserting that scores are exact and sorted."""
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, neighbor)
        for query in range(0, len(vectors), 20)
        for neighbor in np.argsort(-scores[query])[:k]
    }
    assert len(results) == len(expected)
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(scores[query, neighbor], rel=1e-12)
        for query, _, neighbor, score in results
    )
    return len(
        expected & {(query, neighbor) for query, _, neighbor, _ in results}
    ) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_multi_polytope_probes_start_at_query_bucket_and_visit_each_bucket_once():
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hasher = CrossPolytopeHash(dimensions=6, max_norm=1.0, bits=7, tables=2)
    probes = hasher.probes(vectors, 128)
    assert (probes[:, :, 0] == hasher.buckets(vectors)).all()
    assert (probes[:, :, :9] == hasher.probes(vectors, 9)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(256)).all()


def test_meets_recall_target_with_varying_norms_and_skewed_clusters(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 24))[np.maximum(rng.integers(-20, 40, 3_000), 0)]
    vectors = (
        (centers + rng.normal(size=centers.shape) * 0.3)
        * rng.uniform(0.2, 3, (3_000, 1))
    ).astype(np.float32)
    df = frame(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    config = SearchConfig(bucket_rows=16, block_rows=128, sample_queries=40)
    assert (
        recall(
            to_sorted_tuples(
                find_nearest_neighbors(df.where("vec_id % 20 = 0"), df, 10, config)
            ),
            vectors,
            10,
        )
        >= 0.9
    )


def test_small_input_returns_all_neighbors_breaks_ties_by_id_and_skips_invalid_vectors(
    spark,
):
    valid = [
        (0, [1, 0]),
        (9, [2, 5]),
        (3, [2, 5]),
        (3, [2, 5]),
        (4, [-1, 0]),
        (5, [3]),
        (6, [0, 1, 7]),
        (6, [1, 0]),
    ]
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [-math.inf, 0],
    ]
    df = with_conflicting_columns(
        frame(
            spark, [*valid, *enumerate(invalid, 20), (None, [9, 9])], EMBEDDINGS_SCHEMA
        )
    )
    assert to_sorted_tuples(
        find_nearest_neighbors(df.where("vec_id = 0 OR vec_id >= 20"), df)
    ) == [
        (0, 1, 5, 3),
        (0, 2, 3, 2),
        (0, 3, 9, 2),
        (0, 4, 6, 1),
        (0, 5, 4, -1),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = frame(spark, [], EMBEDDINGS_SCHEMA)
    single_df = frame(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert (
        find_nearest_neighbors(empty_df, single_df).isEmpty()
        and find_nearest_neighbors(single_df, empty_df).isEmpty()
    )


def test_meets_recall_target_on_generated_embeddings(spark, sample_dir):
    vectors = np.array(
        [
            row[1]
            for row in to_sorted_tuples(read_table(spark, sample_dir, "embeddings"))
        ]
    )
    assert (
        recall(to_sorted_tuples(embedding_neighbors(spark, sample_dir)), vectors, 20)
        >= 0.9
    )
