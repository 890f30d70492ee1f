"""Approximate nearest neighbor search by inner product, using multiprobe cross-polytope LSH and exact reranking."""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tickframe.llm.cross_polytope import CrossPolytopeHash
from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class SearchConfig:
    """Target recall and LSH index parameters.

    Hash tables are sized for at most ``bucket_rows`` vectors per bucket on average. Oversized buckets are split into
    blocks of ``block_rows``, all of which are searched. The probe count per table is tuned to reach ``recall`` on
    up to ``sample_queries`` queries, measured against a brute-force search over all vectors.
    """

    recall: float = 0.97
    tables: int = 8
    bucket_rows: int = 512
    block_rows: int = 2048
    sample_queries: int = 100
    seed: int = 0


def find_nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Every vector is indexed, and a query never matches its own ID. Scores
    are double-precision inner products, with ties broken by the smaller ID. Probing continues for queries with fewer
    than ``k`` results, so all vectors are returned if there are at most ``k``.

    Rows with a null ID are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Shorter vectors are zero-padded. For duplicate IDs, the highest score is used. If either input is empty,
    no rows are returned. Extra columns are ignored.
    """
    queries = materialize(_filter_valid_vectors(queries).toDF("query_id", "embedding"))
    vectors = _filter_valid_vectors(vectors)
    hasher = _build_hasher(queries, vectors, config)
    index = _with_buckets(vectors, hasher.buckets, hasher.dimensions)
    target_probes = _estimate_probe_count(queries, index, k, hasher, config)
    # Probe each query's own buckets first. Their k-th best score is a lower bound that prunes results of later probes.
    neighbors = None
    pending = queries.withColumn("floor", lit(-math.inf))
    probes_done = 0
    num_probes = 1
    while True:
        pairs = _find_candidates(
            pending, index, k, hasher, slice(probes_done, num_probes), config.block_rows
        )
        neighbors = materialize(
            _select_top_k(
                (
                    pairs
                    if neighbors is None
                    else pairs.unionByName(neighbors.drop("rank"))
                ),
                k,
            )
        )
        min_scores = neighbors.where(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        pending = queries.join(min_scores, "query_id", "left").where(
            isnull("floor") | lit(num_probes < target_probes)
        )
        if num_probes >= 2 ** hasher.bits or pending.isEmpty():
            return neighbors
        pending = pending.fillna(-math.inf, ["floor"])
        probes_done = num_probes
        num_probes = target_probes if num_probes < target_probes else 4 * num_probes


def find_exact_neighbors(
    queries: DataFrame, vectors: DataFrame, k: int = 20, max_queries: int = 100
) -> DataFrame:
    """Return the exact top ``k`` neighbors of up to ``max_queries`` hash-sampled queries, using one full scan."""
    sample = (
        _filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"))
        .limit(max_queries)
        .toDF("query_id", "embedding")
    )
    sample = sample.withColumn("floor", lit(-math.inf)).toArrow()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_top_k_pairs(sample, pa.table(batch), k).to_batches()

    return _select_top_k(
        _filter_valid_vectors(vectors).mapInArrow(score_batches, _PAIRS_SCHEMA), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors.where(is_valid).select(col("vec_id").cast("long"), "embedding")


def _build_hasher(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig
) -> CrossPolytopeHash:
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    sizes_and_norms = vectors.select(size("embedding"), norm).union(
        queries.select(size("embedding"), lit(None))
    )
    stats = sizes_and_norms.toDF("size", "norm").select(
        F.max("size"), F.max("norm"), count("norm")
    )
    dimensions, max_norm, num_vectors = stats.first()
    bits = max((num_vectors // config.bucket_rows).bit_length(), 2)
    return CrossPolytopeHash(
        dimensions or 1, max_norm or 1.0, bits, config.tables, config.seed
    )


def _estimate_probe_count(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    hasher: CrossPolytopeHash,
    config: SearchConfig,
) -> int:
    # Small enough to broadcast: at most ``k`` rows per sampled query.
    ground_truth = materialize(
        find_exact_neighbors(
            queries.toDF("vec_id", "embedding"), index, k, config.sample_queries
        )
    )
    query_neighbors = queries.join(broadcast(ground_truth), "query_id")
    pairs = (
        index.select("vec_id", "buckets")
        .join(broadcast(query_neighbors), "vec_id")
        .toArrow()
    )
    if not len(pairs):
        return 1
    query_matrix, query_indices = np.unique(
        _to_padded_matrix(pairs["embedding"], hasher.dimensions),
        axis=0,
        return_inverse=True,
    )
    neighbor_buckets = np.array(pairs["buckets"].to_pylist())
    num_probes = 1
    while True:
        probed_buckets = hasher.probes(query_matrix, num_probes)
        recall = np.mean(
            [
                (probed_buckets[i] == buckets[:, None]).any()
                for i, buckets in zip(query_indices, neighbor_buckets)
            ]
        )
        if recall >= config.recall or num_probes >= 2**hasher.bits:
            log.info(
                "%d probes of %d buckets per table reach a recall of %.3f",
                num_probes,
                2**hasher.bits,
                recall,
            )
            return num_probes
        num_probes = math.ceil(num_probes * 1.25)


def _find_candidates(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    hasher: CrossPolytopeHash,
    probe_range: slice,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every block of its probed buckets.

    Skewed buckets are salted into a grid that pairs every block of queries with every block of vectors.
    """
    query_buckets = _with_buckets(
        queries,
        lambda matrix: hasher.probes(matrix, probe_range.stop)[:, :, probe_range],
        hasher.dimensions,
    )
    query_buckets, vector_buckets = (
        df.withColumn("bucket", explode("buckets")).drop("buckets")
        for df in (query_buckets, index)
    )
    num_blocks = ceil(count("*") / block_rows)
    query_block_counts, vector_block_counts = (
        df.groupBy("bucket").agg(num_blocks) for df in (query_buckets, vector_buckets)
    )
    grid = materialize(
        query_block_counts.join(vector_block_counts, "bucket").toDF(
            "bucket", "rows", "columns"
        )
    )

    def salt_and_replicate(
        df: DataFrame, id_column: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salted = lookup_join(df, grid, ["bucket"], [id_column])
        salted = salted.withColumn(
            salt_axis, pmod(xxhash64(id_column), col(f"{salt_axis}s"))
        )
        return salted.withColumn(
            replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        ).drop("rows", "columns")

    cell_keys = ["bucket", "row", "column"]
    cells = salt_and_replicate(query_buckets, "query_id", "row", "column").groupBy(
        *cell_keys
    )
    cells = cells.cogroup(
        salt_and_replicate(vector_buckets, "vec_id", "column", "row").groupBy(
            *cell_keys
        )
    )
    return cells.applyInArrow(
        lambda left, right: _compute_top_k_pairs(left, right, k), _PAIRS_SCHEMA
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = distinct_pairs.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_buckets(
    df: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> DataFrame:
    """Add a ``buckets`` array computed from each row's embedding and materialize the result."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH):
                buckets = bucket_fn(
                    _to_padded_matrix(chunk["embedding"], dimensions)
                ).reshape(len(chunk), -1)
                yield chunk.append_column(
                    "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
                )

    return materialize(
        df.mapInArrow(
            add_buckets, f"{df.schema.toNullable().toDDL()}, buckets array<long>"
        )
    )


def _to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), dimensions or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _compute_top_k_pairs(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` vector IDs and scores, excluding scores below its ``floor``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(vectors):
        vectors = vectors.sort_by("vec_id")
        query_matrix = _to_padded_matrix(queries["embedding"])
        vector_matrix = _to_padded_matrix(vectors["embedding"])
        common_dims = min(query_matrix.shape[1], vector_matrix.shape[1])
        vector_ids, first_rows = np.unique(
            vectors["vec_id"].to_numpy(), return_index=True
        )
        for start in range(0, len(queries), _ROWS_PER_BATCH):
            chunk = slice(start, start + _ROWS_PER_BATCH)
            query_ids = queries["query_id"][chunk].to_numpy()
            min_scores = queries["floor"][chunk].to_numpy()
            # Unlike matmul, einsum sums every pair in the same order, so identical vectors get identical scores.
            scores = np.einsum(
                "qd,vd->qv",
                query_matrix[chunk, :common_dims],
                vector_matrix[:, :common_dims],
            )
            if len(vector_ids) < len(vector_matrix):
                scores = np.maximum.reduceat(scores, first_rows, axis=1)
            is_not_self = query_ids[:, None] != vector_ids
            is_top_k = _top_k_mask(np.where(is_not_self, scores, -np.inf), k)
            rows, columns = np.nonzero(
                is_top_k & is_not_self & (scores >= min_scores[:, None])
            )
            results.append(
                (query_ids[rows], vector_ids[columns], scores[rows, columns])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by the lowest column index."""
    kth_index = max(scores.shape[1] - k, 0)
    kth_score = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_better = scores > kth_score
    is_tied = scores == kth_score
    return is_better | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_better.sum(axis=1, keepdims=True))
    )
