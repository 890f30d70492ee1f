"""MinHash signatures using one permutation hashing (Li, Owen and Zhang, 2012) with densification (Shrivastava, 2017).

Classic MinHash hashes every shingle once per slot. Here each shingle is assigned to one slot, which keeps its minimum
hash. An empty slot copies the first non-empty slot in its own random probe sequence. If a bounded number of attempts
finds none, it falls back to the minimum under a slot-specific permutation. All sets use the same probe sequences and
permutations, so two sets match in a slot with probability equal to their Jaccard similarity, regardless of size.
"""

import numpy as np

from tickframe.llm.batches import concat_ranges, splitmix64_finalize

# Each slot stores the shingle's rank in its low bits and the densification attempt number in its high bits.
_RANK_BITS = 28
_DENSIFICATION_ATTEMPTS = 14
_EMPTY_SLOT = np.iinfo(np.uint32).max

# Avoid ``functools.cache``: cached functions are pickled by name, so executors without this package cannot load them.
_densification_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a signature matrix with ``num_slots`` rows and one column per set.

    ``hashes`` holds the concatenated sets and ``counts`` their sizes, each of which must be at least one.
    """
    mixed_hashes = splitmix64_finalize(hashes)
    ranks = mixed_hashes.astype(np.uint32)
    flat_indices = ((mixed_hashes >> 32) * num_slots >> 32).view(np.int64) * len(
        counts
    ) + np.repeat(np.arange(len(counts)), counts)
    sparse_signatures = np.full((num_slots, len(counts)), _EMPTY_SLOT, np.uint32)
    np.minimum.at(sparse_signatures.reshape(-1), flat_indices, ranks >> 32 - _RANK_BITS)

    probe_table, multipliers = _get_densification_tables(num_slots)
    signatures = sparse_signatures.copy()
    for attempt, source_slots in enumerate(probe_table, 1):
        np.minimum(
            signatures,
            sparse_signatures[source_slots] | np.uint32(attempt << _RANK_BITS),
            out=signatures,
        )

    empty_slots, set_indices = np.divmod(
        np.flatnonzero(signatures == _EMPTY_SLOT), len(counts)
    )
    sizes = counts[set_indices]
    set_ranks = ranks[concat_ranges((np.cumsum(counts) - counts)[set_indices], sizes)]
    signatures[empty_slots, set_indices] = np.minimum.reduceat(
        set_ranks * np.repeat(multipliers[empty_slots], sizes), np.cumsum(sizes) - sizes
    )
    return signatures


def _get_densification_tables(num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source slot to probe for each attempt and slot, and an odd fallback multiplier for each slot."""
    if num_slots not in _densification_cache:
        random_values = splitmix64_finalize(
            np.arange(1, (_DENSIFICATION_ATTEMPTS + 1) * num_slots + 1, dtype=np.uint64)
        ).reshape(-1, num_slots)
        _densification_cache[num_slots] = np.argsort(random_values[1:]), random_values[
            0
        ].astype(np.uint32) | np.uint32(1)
    return _densification_cache[num_slots]
