"""Near-duplicate clustering of short texts: character-shingle MinHash, LSH banding, exact Jaccard and union-find."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickframe.llm.batches import (
    to_code_points,
    decoded,
    chunk_by_bytes,
    splitmix64_finalize,
    encode_utf8,
)
from tickframe.llm.buckets import find_bucket_components
from tickframe.llm.signatures import compute_signatures
from tickframe.llm.union_find import LINKS_SCHEMA
from tickframe.session import get_shuffle_partitions
from tickframe.workspace import materialize

# One entry per text and band. log_weight is the log2 of the text's shingle count.
_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("member", "<i8"), ("log_weight", "i1")])
_MIN_WEIGHT = 512
_ENTRIES_PER_SHARD = 1_000_000
_SHINGLES_IN_CACHE = 65_536
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold and MinHash LSH parameters.

    With the defaults, a pair becomes a candidate with probability 99.7% at the threshold and 99.996% at a similarity
    of 0.85. Every link is verified, so pairs below the threshold are never linked directly.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 32
    rows_per_band: int = 8

    def shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit shingle hashes and the shingle count of each text.

        Case and whitespace are normalized. A text shorter than a shingle is padded to one shingle.
        """
        normalized = [
            _normalize_whitespace(decoded(text).lower()).ljust(self.shingle_chars)
            for text in texts
        ]
        lengths = np.fromiter(map(len, normalized), np.int64)
        code_points = to_code_points("".join(normalized)).astype(np.uint64)
        hashes = code_points[self.shingle_chars - 1 :].copy()
        for offset in range(self.shingle_chars - 1):
            hashes *= _GOLDEN_RATIO
            hashes += code_points[offset : offset + len(hashes)]
        is_within_text = np.ones(len(hashes), bool)
        is_within_text[
            np.cumsum(lengths[:-1])[:, None] - np.arange(1, self.shingle_chars)
        ] = False
        return hashes[is_within_text], lengths - self.shingle_chars + 1

    def band_keys(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one bucket key per text and band by hashing ``rows_per_band`` signature slots."""
        num_slots = self.bands * self.rows_per_band
        weights = splitmix64_finalize(
            np.arange(1, num_slots + 1, dtype=np.uint64)
        ) | np.uint64(1)
        bands = (
            compute_signatures(hashes, counts, num_slots) * weights[:, None]
        ).reshape(self.bands, self.rows_per_band, -1)
        return splitmix64_finalize(bands.sum(axis=1)).view(np.int64).T


def _normalize_whitespace(text: str) -> str:
    # The fast path is safe because the space is the only printable whitespace character.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def find_similar_components(
    texts: DataFrame, similarity: Similarity = Similarity(), block_shingles: int = 2**19
) -> DataFrame:
    """Return the ``node`` and connected ``component`` of every text that is similar to at least one other.

    ``texts`` must be materialized, with a unique long ``member`` and a ``text`` column. ``block_shingles`` bounds the
    memory used per comparison. It does not affect recall: every link between texts that share a band is found.
    """
    texts = texts.select("member", encode_utf8("text").alias("text"))
    entries = materialize(_find_shared_buckets(texts, similarity))
    candidates = materialize(
        texts.join(entries.select("member").distinct().hint("shuffle_hash"), "member")
    )

    def find_links(groups: DataFrame) -> DataFrame:
        keyed_groups = (
            groups.select("members")
            .distinct()
            .select(xxhash64("members").alias("group"), "members")
        )
        member_texts = keyed_groups.select(
            "group", explode("members").alias("member")
        ).join(candidates, "member")
        grouped_texts = (
            member_texts.repartition("group")
            .groupBy("group")
            .agg(collect_list(struct("member", "text")))
        )
        return grouped_texts.drop("group").mapInArrow(
            partial(_find_verified_links, similarity=similarity), LINKS_SCHEMA
        )

    return find_bucket_components(
        entries, find_links, block_shingles, _merge_overlapping_groups
    )


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge groups with the same first member, unless their union is more than twice the size of the largest.

    Near-duplicates collide in most bands, so merging shuffles and compares their texts once instead of once per band.
    Each text is in one block per band, which bounds the size of the collected sets.
    """
    variants = groups.groupBy(col("members")[0]).agg(
        collect_set("members").alias("variants")
    )
    merged = variants.withColumn(
        "union", sort_array(array_distinct(flatten("variants")))
    )
    can_merge = F.size("union") <= 2 * array_max(
        transform("variants", lambda members: F.size(members))
    )
    return merged.select(
        explode(when(can_merge, array("union")).otherwise(col("variants"))).alias(
            "members"
        )
    )


def _find_shared_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``bucket``, ``member`` and ``weight`` of band entries in buckets with more than one entry.

    Nearly all buckets are singletons, so entries are shuffled as packed binary values per batch and shard, not as rows.
    """
    min_shards = math.ceil(texts.count() * similarity.bands / _ENTRIES_PER_SHARD)
    pack_entries = partial(
        _pack_band_entries,
        similarity=similarity,
        shards=max(min_shards, get_shuffle_partitions(texts.sparkSession)),
    )
    by_shard = texts.mapInArrow(
        pack_entries, "shard long, is_shared boolean, entries binary"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        _drop_singleton_buckets, "bucket long, member long, weight long"
    )


def _pack_band_entries(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.empty((len(batch), similarity.bands), _ENTRY_DTYPE)
        entries["member"] = batch["member"].to_numpy()[:, None]
        for chunk in chunk_by_bytes(batch["text"], _SHINGLES_IN_CACHE):
            hashes, counts = similarity.shingles(batch["text"][chunk].to_pylist())
            entries["bucket"][chunk] = similarity.band_keys(hashes, counts)
            entries["log_weight"][chunk] = np.log2(
                np.maximum(counts, _MIN_WEIGHT)
            ).round()[:, None]
        yield _partition_entries(entries.ravel(), shards)


def _partition_entries(entries: np.ndarray, shards: int) -> pa.RecordBatch:
    """Partition entries into shards, spreading out large buckets to avoid skew.

    Two entries per bucket go to the bucket's shard, which is enough to detect a collision. The rest are flagged as
    shared and partitioned by member hash.
    """
    order = np.argsort(entries["bucket"])
    buckets = entries["bucket"][order]
    is_shared = np.zeros(len(entries), bool)
    is_shared[order[2:]] = buckets[2:] == buckets[:-2]
    partition_keys = entries["bucket"] % shards * 2
    partition_keys[is_shared] = (
        splitmix64_finalize(entries["member"][is_shared].view(np.uint64)) % shards * 2
        + 1
    )
    order = np.argsort(
        partition_keys.astype(np.min_scalar_type(2 * shards)), kind="stable"
    )
    starts = np.flatnonzero(np.diff(partition_keys[order], prepend=-1))
    payloads = pa.array(
        [part.tobytes() for part in np.split(entries.take(order), starts)[1:]], "binary"
    )
    shard_ids, shared_flags = np.divmod(partition_keys[order[starts]], 2)
    return pa.record_batch(
        {"shard": shard_ids, "is_shared": shared_flags == 1, "entries": payloads}
    )


def _drop_singleton_buckets(parcels: pa.Table) -> pa.Table:
    payloads = parcels["entries"].to_pylist()
    entries = np.frombuffer(b"".join(payloads), _ENTRY_DTYPE)
    is_shared = np.repeat(
        parcels["is_shared"].to_numpy(),
        [len(payload) // _ENTRY_DTYPE.itemsize for payload in payloads],
    )
    order = np.argsort(entries["bucket"])
    collisions = np.flatnonzero(np.diff(entries["bucket"][order]) == 0)
    is_shared[order[collisions]] = is_shared[order[collisions + 1]] = True
    bucket, member, log_weight = (
        entries[name][is_shared] for name in _ENTRY_DTYPE.names
    )
    return pa.table(
        {"bucket": bucket, "member": member, "weight": 1 << log_weight.astype(np.int64)}
    )


def _find_verified_links(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column(0)
        members, texts = groups.flatten().flatten()
        roots, start = np.arange(len(members)), 0
        for size in groups.value_lengths().to_pylist():
            shingles = similarity.shingles(texts[start : start + size].to_pylist())
            roots[start : start + size] = start + _find_jaccard_roots(
                *shingles, similarity.threshold
            )
            start += size
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"src": members.take(linked), "dst": members.take(roots[linked])}
        )


def _find_jaccard_roots(
    hashes: np.ndarray, counts: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of each text's component root, skipping comparisons between already connected texts."""
    bitsets, sizes = _build_shared_shingle_bitsets(hashes, counts)
    roots = np.arange(len(counts))
    for i in range(len(counts) - 1):
        candidates = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
        if not len(candidates):
            break
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(axis=1)
        should_merge = np.zeros(len(roots), bool)
        should_merge[
            roots[
                candidates[
                    overlap / (sizes[i] + sizes[candidates] - overlap) >= threshold
                ]
            ]
        ] = True
        roots[should_merge[roots]] = roots[i]
    return roots


def _build_shared_shingle_bitsets(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bitset of shingles that occur more than once in the group, and its distinct shingle count."""
    order = np.argsort(hashes)
    text_indices = np.repeat(np.arange(len(counts)), counts)[order]
    hashes = hashes[order]
    is_boundary = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_singleton = is_boundary[:-1] & is_boundary[1:]
    bit_positions = np.cumsum(is_boundary[:-1][~is_singleton], dtype=np.uint64)
    bitsets = np.zeros(
        (len(counts), int(bit_positions.max(initial=0)) // 64 + 1), np.uint64
    )
    flat_indices = text_indices[~is_singleton] * bitsets.shape[1] + (
        bit_positions >> 6
    ).view(np.int64)
    np.bitwise_or.at(
        bitsets.reshape(-1), flat_indices, np.uint64(1) << (bit_positions & 63)
    )
    shared_counts = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
    return bitsets, shared_counts + np.bincount(
        text_indices[is_singleton], minlength=len(counts)
    )
