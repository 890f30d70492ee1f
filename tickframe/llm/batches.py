"""Helpers for running Python UDFs on size-limited text batches, and array utilities shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickframe.session import default_setting

TextFunction = Callable[[list[bytes]], list]

CHUNK_BYTES = 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few megabytes within this context, unless the session already sets a limit."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 3 * CHUNK_BYTES
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def decoded(text: bytes) -> str:
    return text.decode(errors="replace")


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier element gets its own slice."""
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative):
        stop = max(
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + max_weight, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks of about ``max_bytes`` bytes."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def map_texts(
    text: Column | str, mapper_factory: Callable[[], TextFunction], result_type: str
) -> Column:
    """Apply a Python function to the UTF-8 bytes of ``text`` in an Arrow UDF, treating null as an empty string.

    Each task calls ``mapper_factory`` once and passes the returned function about a megabyte of text at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in batches:
            results = [
                pa.array(mapper(texts[chunk].to_pylist()), arrow_type)
                for chunk in chunk_by_bytes(texts)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or a filter on the result would be pushed down and evaluate it a second time.
    return arrow_udf(map_batches, result_type).asNondeterministic()(encode_utf8(text))
