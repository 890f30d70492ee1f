"""Parquet storage for token ids: one list per document, in shards sorted by ``doc_id``, tuned for selective reads.

A dataset is a directory with two tables. ``shards`` has ``doc_id``, ``shard``, ``offset`` (the token offset within
the shard), ``n_tokens`` and ``token_ids``. ``manifest`` has one row per shard with its global token offset, and is
written last. Small row groups and pages with min/max indexes let readers skip most data when filtering by document
or token range. Queries that only need counts never read the token lists.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tickframe import filesystem
from tickframe.llm.batches import chunk_by_bytes, limit_arrow_batch_size, encode_utf8
from tickframe.llm.token_encoding import WordEncoder, encode_texts
from tickframe.operators.lookup import lookup_join
from tickframe.session import get_shuffle_partitions

SHARDS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, shard_tokens long, shard_start long"

_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings. Use ``dictionary`` encoding for word ids and ``delta`` for ids with small increments."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be 'dictionary' or 'delta', not {self.encoding!r}."
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shards: int | None = None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write a new dataset sorted by ``doc_id``.

    ``tokenizer_file`` is loaded with the tokenizers library and only needs to be readable on the driver. Set
    ``by_word`` if the tokenizer discards whitespace and no token spans it: token ids are then cached per word on
    each worker, giving the same output several times faster. ``shards`` defaults to the session's shuffle
    partition count.

    Null or empty text is encoded as just ``end_id``. Null ids sort last. Rows with duplicate ids are all written,
    ordered deterministically by text hash. Empty input produces an empty dataset, and extra columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Sort before tokenizing, because the texts are smaller than their token ids.
    sorted_df = (
        documents.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
        .repartitionByRange(shards or get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
    )
    encoded_df = sorted_df.mapInArrow(
        partial(
            _encode_shard, shared=tokenizer_broadcast, by_word=by_word, end_id=end_id
        ),
        SHARDS_SCHEMA,
    )
    with limit_arrow_batch_size(spark):
        encoded_df.write.options(**layout.options()).parquet(
            filesystem.join(path, "shards")
        )
    _build_manifest(_read_shards(spark, path)).write.parquet(
        filesystem.join(path, "manifest")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` for each document.

    Filtering on ``doc_id`` skips row groups and pages, and omitting ``token_ids`` avoids reading the token lists.
    """
    shard_starts_df = read_manifest(spark, path).select("shard", "shard_start")
    joined_df = lookup_join(
        _read_shards(spark, path), shard_starts_df, ["shard"], ["offset"]
    )
    return joined_df.select(
        "doc_id",
        (col("shard_start") + col("offset")).alias("start"),
        "n_tokens",
        "token_ids",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as ``doc_id``, ``start`` and sliced ``token_ids`` per document."""
    shard_start = col("shard_start")
    overlapping_df = read_manifest(spark, path).where(
        (shard_start < stop) & (shard_start + col("shard_tokens") > start)
    )
    shard_bounds = (
        overlapping_df.select(F.min("shard"), F.max("shard"), F.max(shard_start))
        .fillna(-1)
        .first()
    )
    first_shard, last_shard, last_shard_start = shard_bounds
    shard = col("shard")
    candidates_df = _read_shards(spark, path).where(
        shard.between(first_shard, last_shard)
    )
    candidates_df = candidates_df.where(
        (shard < last_shard) | (col("offset") < stop - last_shard_start)
    )
    doc_start = shard_start + col("offset")
    slice_start = greatest(doc_start, lit(start))
    slice_stop = least(doc_start + col("n_tokens"), lit(stop))
    token_slice = F.slice(
        "token_ids",
        (slice_start - doc_start + 1).cast("int"),
        (slice_stop - slice_start).cast("int"),
    )
    joined_df = lookup_join(
        candidates_df,
        overlapping_df.select("shard", "shard_start"),
        ["shard"],
        ["offset"],
    ).where(slice_start < slice_stop)
    return joined_df.select(
        "doc_id", slice_start.alias("start"), token_slice.alias("token_ids")
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(filesystem.join(path, "manifest"))


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a token id list serialized as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(id_lists.offsets.to_pylist())
            ],
            "int64",
        )

    return arrow_udf(compute_checksums, "long")(token_ids)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(filesystem.join(path, "shards"))


def _build_manifest(shards: DataFrame) -> DataFrame:
    shard_stats_df = shards.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    cumulative_tokens = F.sum("shard_tokens").over(Window.orderBy("shard"))
    return shard_stats_df.withColumn(
        "shard_start", cumulative_tokens - col("shard_tokens")
    )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, by_word: bool, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so tokenizer threads would only add overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    worker_state = shared.value
    if "encode" not in worker_state:
        worker_state["encode"] = (
            WordEncoder(worker_state["tokenizer"])
            if by_word
            else partial(encode_texts, worker_state["tokenizer"])
        )
    tokens_written = 0
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES)
    ):
        encoded = worker_state["encode"](rows["text"].to_pylist())
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        offsets = encoded.offsets.to_numpy() + np.arange(len(rows) + 1)
        id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        columns = [
            rows["doc_id"],
            rows["shard"],
            tokens_written + offsets[:-1],
            np.diff(offsets),
            id_lists,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "shard", "offset", "n_tokens", "token_ids"]
        )
        tokens_written += len(ids)
        pa.default_memory_pool().release_unused()
