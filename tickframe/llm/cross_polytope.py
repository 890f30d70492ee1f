"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A pseudo-random rotation applies three stages of random sign flips and a fast Hadamard transform. A rotated unit vector
hashes to its nearest signed axis, and a table's bucket ID concatenates the axes from each of its polytopes.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

_NUM_STAGES = 3
_CHOICES_PER_BATCH = 2**20


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    dim, num_vectors = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(dim >> level + 1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, num_vectors) / columns.dtype.type(np.sqrt(dim))


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH ``tables`` of ``2 ** bits`` buckets each, for inner-product search on vectors with norm up to ``max_norm``.

    Each indexed vector is augmented with one coordinate that brings its norm to ``max_norm``, and each query with a
    zero. Maximizing the inner product is then equivalent to minimizing the angle (Neyshabur and Srebro, 2015).
    """

    dimensions: int
    max_norm: float
    bits: int
    tables: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in every table. IDs are numbered consecutively across tables."""
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(
            np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
        )
        return self._nearest(np.hstack([scaled, extra_coordinate]), 1)[:, :, 0]

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets for each query and table, nearest first."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._nearest(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), num_probes
        )

    def _nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        padded_dim = 1 << self.dimensions.bit_length()
        columns = np.zeros((padded_dim, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        nearest_buckets = np.empty(
            (len(unit_vectors), self.tables, min(k, 2**self.bits)), np.int64
        )
        batch_size = max(_CHOICES_PER_BATCH // (k * padded_dim), 1)
        for start, table in product(
            range(0, len(unit_vectors), batch_size), range(self.tables)
        ):
            batch = slice(start, start + batch_size)
            nearest_buckets[batch, table] = self._nearest_in_table(
                columns[:, batch], table, k
            )
        return nearest_buckets

    def _nearest_in_table(self, columns: np.ndarray, table: int, k: int) -> np.ndarray:
        """Beam-search the top ``k`` buckets one polytope at a time. The last polytope may use only some coordinates."""
        dim, num_vectors = columns.shape
        rng = np.random.default_rng([self.seed, table])
        buckets = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1), np.float32)
        for bits_used in range(0, self.bits, dim.bit_length()):
            bits = min(dim.bit_length(), self.bits - bits_used)
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (_NUM_STAGES, dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated[: 1 << bits - 1].T
            axes, axis_scores = _top_k_per_row(
                np.hstack([coordinates, -coordinates]), k
            )
            candidates = (buckets[:, :, None] << bits | axes[:, None, :]).reshape(
                num_vectors, -1
            )
            top_indices, scores = _top_k_per_row(
                (scores[:, :, None] + axis_scores[:, None, :]).reshape(num_vectors, -1),
                k,
            )
            buckets = np.take_along_axis(candidates, top_indices, axis=1)
        return buckets


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
