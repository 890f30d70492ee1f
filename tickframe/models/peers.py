"""Find a peer with highly correlated daily returns for each symbol, using locality-sensitive hashing (LSH).

Correlation is the cosine similarity of centered return series, so random hyperplanes (Charikar, 2002) hash correlated
symbols to the same bucket. Each bucket is searched with one matrix product. Large buckets are split into blocks and
searched pairwise, so all symbols that share a bucket are still compared.
"""

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tickframe.functions.times import date_of, is_weekday
from tickframe.operators.lookup import lookup_join
from tickframe.operators.quotes import quote_order_columns
from tickframe.operators.ranking import latest_per_group, top_k
from tickframe.workspace import materialize

MIN_RETURNS = 20
MIN_CORRELATION = 0.8
# A pair at the target correlation is missed with at most MISS_PROBABILITY; more correlated pairs are missed less often.
TARGET_CORRELATION = 0.85
MISS_PROBABILITY = 0.01

_SYMBOLS_PER_BUCKET = 256
_SYMBOLS_PER_BLOCK = 1024


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Compute close-to-close log returns per symbol, using the last ``previous_close`` reported on each weekday."""
    weekday_quotes = quotes.withColumn("date", date_of("quoted_at")).where(
        is_weekday(col("date"))
    )
    closes = latest_per_group(
        weekday_quotes.where("previous_close > 0"),
        ["symbol", "date"],
        quote_order_columns(quotes),
        ["previous_close"],
    )
    lagged_close = lag("previous_close").over(
        Window.partitionBy("symbol").orderBy("date")
    )
    return closes.select(
        "symbol", "date", log(col("previous_close") / lagged_close).alias("value")
    ).dropna()


def find_correlated_peers(returns: DataFrame, seed: int = 0) -> DataFrame:
    """Return the best ``peer`` found per symbol and their exact ``correlation``, if at least ``MIN_CORRELATION``."""
    series = materialize(
        returns.groupBy("symbol").agg(
            map_from_entries(collect_list(struct("date", "value"))).alias("by_date")
        )
    )
    (dates,) = (
        series.select(explode(map_keys("by_date")).alias("date"))
        .agg(collect_set("date"))
        .first()
    )
    eligible_series = series.where(size("by_date") >= MIN_RETURNS)
    vectors = materialize(_to_dense_vectors(eligible_series, sorted(dates)))
    # Symbols with identical series are each other's best peers, so deduplicate them and search only the first.
    distinct_vectors = materialize(
        vectors.groupBy("vector").agg(
            F.min("symbol").alias("first"), F.max("symbol").alias("last")
        )
    )
    duplicates = lookup_join(
        vectors, distinct_vectors.where("first != last"), ["vector"], ["symbol"]
    )
    duplicates = duplicates.selectExpr(
        "symbol", "IF(symbol = first, last, first) AS peer", "1D AS correlation"
    )
    bucketed = _assign_lsh_buckets(
        distinct_vectors.selectExpr("first AS symbol", "vector"),
        len(dates),
        *choose_lsh_params(distinct_vectors.count()),
        seed
    )
    candidates = duplicates.union(
        _find_best_peers(_expand_block_pairs(materialize(bucketed)))
    )
    return top_k(candidates, 1, [desc("correlation"), "peer"], per=["symbol"]).drop(
        "position"
    )


def choose_lsh_params(num_symbols: int) -> tuple[int, int]:
    """Return the number of hyperplanes that keeps buckets small and of hash tables that meets ``MISS_PROBABILITY``."""
    num_bits = max(math.ceil(math.log2(max(num_symbols, 1) / _SYMBOLS_PER_BUCKET)), 1)
    collision_probability = (1 - math.acos(TARGET_CORRELATION) / math.pi) ** num_bits
    return num_bits, math.ceil(
        math.log(MISS_PROBABILITY) / math.log(1 - collision_probability)
    )


def _to_dense_vectors(series: DataFrame, dates: list[date]) -> DataFrame:
    """Convert each series to a vector over ``dates``, filling missing returns with 0 and dropping constant vectors."""
    vector = transform(
        lit(dates).cast("array<date>"),
        lambda day: coalesce(col("by_date")[day], lit(0.0)),
    )
    return series.select("symbol", vector.alias("vector")).where(
        array_min("vector") < array_max("vector")
    )


def _assign_lsh_buckets(
    vectors: DataFrame, num_dims: int, num_bits: int, num_tables: int, seed: int
) -> DataFrame:
    """Return one row per symbol and hash table. ``bucket`` encodes the table index and a sign bit per hyperplane."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (num_tables, num_dims, num_bits)
        )
        bit_weights = 1 << np.arange(num_bits)
        for batch in batches:
            returns = batch["vector"].flatten().to_numpy().reshape(-1, num_dims)
            centered = returns - returns.mean(axis=1, keepdims=True)
            for table_index, planes in enumerate(hyperplanes):
                yield batch.append_column(
                    "bucket",
                    pa.array(
                        (centered @ planes > 0) @ bit_weights
                        + (table_index << num_bits)
                    ),
                )

    return vectors.mapInArrow(
        hash_batches, "symbol string, vector array<double>, bucket bigint"
    )


def _expand_block_pairs(bucketed: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate each row to every ``pair`` that includes its block."""
    block_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / _SYMBOLS_PER_BLOCK).alias("blocks")
    )
    block_id = pmod(xxhash64("symbol"), col("blocks"))
    num_blocks = col("blocks")
    pair_id = least(block_id, "partner") * num_blocks + greatest(block_id, "partner")
    return (
        lookup_join(bucketed, block_counts, ["bucket"], ["symbol"])
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .where((block_id != col("partner")) | (num_blocks == 1))
        .select("symbol", "vector", "bucket", pair_id.alias("pair"))
    )


def _find_best_peers(block_pairs: DataFrame) -> DataFrame:
    def find_peers_in_group(group: pa.Table) -> pa.Table:
        returns = (
            group["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        correlations = np.atleast_2d(np.corrcoef(returns))
        np.fill_diagonal(correlations, -1.0)
        symbols = group["symbol"]
        max_corr = correlations.max(axis=1)
        peers = pa.table(
            {
                "symbol": symbols,
                "peer": symbols.take(correlations.argmax(axis=1)),
                "correlation": max_corr,
            }
        )
        return peers.filter(max_corr >= MIN_CORRELATION)

    grouped = block_pairs.groupBy("bucket", "pair")
    return grouped.applyInArrow(
        find_peers_in_group, "symbol string, peer string, correlation double"
    )
