"""Near-duplicate document detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

The 64 bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints differ in at most
``max_distance`` bits, some segment starts a chain whose first ``n`` segments contain at most their proportional share
of those bits, for every ``n``. The chain prefix is the join key. The remaining segments prune candidate pairs within
each bucket before the full Hamming distance check. The filter produces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickframe.llm.batches import map_texts, chunk_by_weight
from tickframe.llm.buckets import find_bucket_components
from tickframe.llm.documents import document_key, join_decisions
from tickframe.llm.union_find import LINKS_SCHEMA, union_sets
from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize, materialize_with_metric

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Above this mean bucket size, pairwise comparison costs more than shuffling the extra keys of a longer chain.
_MEAN_BUCKET_SIZE = 256
_MEMBERS_PER_BATCH = 50_000
_SHINGLES_PER_BATCH = 60_000


@dataclass(frozen=True)
class SegmentRing:
    """Bit masks and Hamming distance budgets for chains of fingerprint segments."""

    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain_mask(self, start: int, length: int) -> int:
        return sum(self._half(2 * start + half) for half in range(2 * length))

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return join key masks, at least one of which excludes all differing bits of a chain within its budgets.

        Each mask excludes one half segment per allowed differing bit, subject to the budget of every chain prefix.
        """
        return [
            self.chain_mask(start, length)
            - sum(self._half(2 * start + half) for half in excluded)
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                num_excluded <= self.budget(half // 2 + 1)
                for num_excluded, half in enumerate(excluded, 1)
            )
        ]

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length that meets the target mean bucket size, capped at ``min(segments, 4)``."""
        for length in range(1, min(self.segments, 4)):
            if (
                num_fingerprints
                <= _MEAN_BUCKET_SIZE << self.key_masks(0, length)[0].bit_count()
            ):
                return length
        return min(self.segments, 4)

    def _half(self, index: int) -> int:
        halves = 2 * self.segments
        return (1 << FINGERPRINT_BITS * (index % halves + 1) // halves) - (
            1 << FINGERPRINT_BITS * (index % halves) // halves
        )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each word shingle, after ASCII lowercasing.

    Text with fewer than ``shingle_words`` words yields one shingle, and blank text yields none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash as the bitwise majority of ``shingle_hashes``. Null or blank text hashes to 0."""
    return map_texts(
        text,
        lambda: lambda texts: [
            _bitwise_majority(shingle_hashes(t, shingle_words)) for t in texts
        ],
        "long",
    )


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_length: int | None = None,
    block_size: int = 2048,
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct ``fingerprint`` within ``max_distance`` bits of another.

    ``key_length`` and ``block_size`` only affect performance. By default, ``key_length`` is derived from the number
    of distinct fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}.")
    ring = SegmentRing(max_distance)
    distinct_df, num_fingerprints = materialize_with_metric(
        fingerprints.selectExpr("fingerprint AS member").distinct(), F.count("*")
    )
    length = key_length or ring.key_length(num_fingerprints)
    hash_tables = [
        (start, mask)
        for start in range(ring.segments)
        for mask in ring.key_masks(start, length)
    ]
    bucket_keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(lit(table_id), _apply_mask("member", mask)).alias("key"),
        )
        for table_id, (start, mask) in enumerate(hash_tables)
    ]
    entries_df = distinct_df.select(
        explode(array(*bucket_keys)).alias("bucket"), "member", lit(1).alias("weight")
    )
    return find_bucket_components(
        entries_df,
        lambda groups: groups.select("bucket.start", "members").mapInArrow(
            partial(_find_links, ring=ring), LINKS_SCHEMA
        ),
        block_size,
    )


def _apply_mask(column: str, mask: int) -> Column:
    return col(column).bitwiseAND(
        lit(np.uint64(mask).view(np.int64).item()).cast("long")
    )


def _find_links(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_weight(
            batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
        ):
            yield _find_spanning_links(batch[chunk], ring)


def _find_spanning_links(groups: pa.RecordBatch, ring: SegmentRing) -> pa.RecordBatch:
    """Link matching members to their union-find root, comparing pairs ``offset`` apart in all groups at once."""
    members = groups["members"].flatten().to_numpy()
    sizes = groups["members"].value_lengths().to_numpy()
    chain_starts = np.repeat(groups["start"].to_numpy(), sizes)
    group_ends = np.repeat(np.cumsum(sizes), sizes)
    chain_filters = [
        (
            np.array(
                [ring.chain_mask(start, length) for start in range(ring.segments)],
                np.uint64,
            ),
            ring.budget(length),
        )
        for length in range(2, ring.segments)
    ]
    roots = np.arange(len(members))
    active = np.arange(len(members))
    for offset in count(1):
        left = active = active[active + offset < group_ends[active]]
        if not len(left):
            break
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        for masks, budget in chain_filters:
            within_budget = (
                np.bitwise_count(diff_bits & masks[chain_starts[left]]) <= budget
            )
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = union_sets(roots, left, left + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return pa.record_batch(
        {"src": members[non_roots], "dst": members[roots[non_roots]]}
    )


def assign_simhash_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and ``is_first`` (within its group) for each row.
    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``.
    ``component_id`` is the group's smallest ``doc_id``, or null if all its ids are null.

    Null and blank texts have fingerprint 0, so they share a group. Text is never truncated, duplicate rows produce
    duplicate results, empty input returns no rows, and extra columns are ignored.
    """
    fingerprints_df = documents.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df)
    components_df = find_hamming_components(fingerprints_df, max_distance).toDF(
        "fingerprint", "component"
    )
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )
    duplicates_df = counts_df.join(components_df, "fingerprint", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates_df = materialize(
        duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    first_keys_df = duplicates_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    groups_df = lookup_join(
        duplicates_df.select("fingerprint", "component"),
        first_keys_df,
        ["component"],
        ["fingerprint"],
    )
    first_key = coalesce("first", "key")
    return lookup_join(
        fingerprints_df, groups_df.drop("component"), ["fingerprint"], ["key"], "left"
    ).select(
        "key.doc_id",
        "key",
        "fingerprint",
        first_key.doc_id.alias("component_id"),
        (first_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per ``assign_simhash_groups`` group, preserving all columns."""
    first_keys_df = (
        assign_simhash_groups(documents, shingle_words, max_distance)
        .where("is_first")
        .select("key")
    )
    canonical_df = join_decisions(documents, first_keys_df, "left_semi")
    row_number = expr("row_number() OVER (PARTITION BY key ORDER BY key)")
    return (
        canonical_df.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .select("row.*")
    )
