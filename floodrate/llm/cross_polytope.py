"""Cross-polytope LSH for unit vectors (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed
to the nearest signed axis. Each table concatenates several such hashes into a bucket id.
"""

import math
from collections.abc import Iterator

import numpy as np

_ROUNDS = 3


class CrossPolytopes:
    """Hash functions for ``tables`` hash tables of 2 ** ``bits`` buckets each. Bucket ids are unique across tables."""

    def __init__(self, dimension: int, bits: int, tables: int, seed: int):
        self.dimension = dimension
        self.bits = bits
        self.tables = tables
        self._padded = 1 << (dimension - 1).bit_length()
        # The last polytope may use a subset of the axes, to support any number of bits.
        full_polytopes, remaining_bits = divmod(bits, self._padded.bit_length())
        self._axes = [self._padded] * full_polytopes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = tables, len(self._axes), _ROUNDS, self._padded, 1
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vectors, tables)."""
        buckets = np.tile(np.arange(self.tables), (len(unit_vectors), 1))
        for table in range(self.tables):
            for vertex_scores in self._nearness(unit_vectors, table):
                buckets[:, table] = buckets[:, table] * vertex_scores.shape[
                    1
                ] + vertex_scores.argmax(axis=1)
        return buckets

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets per table most likely to hold each vector's neighbours, its own first."""
        return np.stack(
            [
                self._probe_table(unit_vectors, table, num_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1))
        for vertex_scores in self._nearness(unit_vectors, table):
            vertices = np.argsort(-vertex_scores, axis=1, kind="stable")
            # Prune candidates: the i-th best partial bucket with the j-th best vertex ranks no better than i * j.
            rank_bounds = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(vertices.shape[1]) + 1
            )
            i, j = np.nonzero(rank_bounds <= num_probes)
            scores = (
                scores[:, i] + np.take_along_axis(vertex_scores, vertices, axis=1)[:, j]
            )
            buckets = buckets[:, i] * vertices.shape[1] + vertices[:, j]
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            buckets = np.take_along_axis(buckets, top_idx, axis=1)
            scores = np.take_along_axis(scores, top_idx, axis=1)
        return buckets

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield each vector's similarity to each signed axis, per polytope, weighted by information content."""
        for num_axes, signs_by_round in zip(self._axes, self._signs[table]):
            rotated = np.zeros((self._padded, len(unit_vectors)), np.float32)
            rotated[: unit_vectors.shape[1]] = unit_vectors.T
            for signs in signs_by_round:
                rotated = hadamard(rotated * signs)
            yield np.concatenate(
                [rotated[:num_axes], -rotated[:num_axes]]
            ).T * math.sqrt(math.log(2 * num_axes))


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). Length d must be a power of 2."""
    length, num_columns = columns.shape
    for level in range(length.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, (length >> level + 1) * num_columns)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(length, num_columns) / math.sqrt(length)
