"""Word shingling, prefix filtering under multiple global orderings, and exact Jaccard comparison of blocks of sets.

Two sets with a Jaccard similarity of at least t share one of the first n - ceil(t n) + 1 elements of each, under any
global ordering. A pair can therefore be pruned as soon as its prefixes are disjoint under one ordering
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from floodrate.llm.batches import run_offsets
from floodrate.llm.words import word_hashes

# Multiplying by an odd factor permutes the 64-bit hashes, giving a global ordering without collecting statistics.
_ORDER_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64).view(
    np.int64
)
HASH_ORDERS = len(_ORDER_FACTORS)

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Match criterion for texts: a Jaccard similarity of at least ``percent`` over ``width``-word shingles."""

    width: int
    percent: int

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
        words, offsets = word_hashes(texts)
        padded = np.insert(words, np.repeat(offsets[1:], self.width - 1), 0)
        hashes = np.zeros(max(len(padded) - self.width + 1, 0), np.uint64)
        for shift in range(self.width):
            hashes = (hashes ^ padded[shift : shift + len(hashes)]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        starts = offsets[:-1] + np.arange(len(texts)) * (self.width - 1)
        word_counts = np.diff(offsets)
        ends = starts + np.maximum(word_counts - self.width + 1, word_counts > 0)
        return [
            _distinct(hashes[start:end].view(np.int64))
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def prefixes_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's prefix under each of the ``HASH_ORDERS`` orderings, as one row of permuted hashes each."""
        length = len(shingles) * (100 - self.percent) // 100 + 1
        return np.sort(shingles * _ORDER_FACTORS[:, None], axis=1)[:, :length].copy()

    def links(
        self,
        left: Sequence[np.ndarray],
        right: Sequence[np.ndarray],
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``pair_mask`` pairs that match, applying length and prefix filters before verifying."""
        left_sizes = np.array([*map(len, left)])[:, None]
        right_sizes = np.array([*map(len, right)])
        pair_mask = pair_mask & (100 * left_sizes >= self.percent * right_sizes)
        pair_mask &= 100 * right_sizes >= self.percent * left_sizes
        for prefixes in zip(
            zip(*map(self.prefixes_of, left)), zip(*map(self.prefixes_of, right))
        ):
            pair_mask &= _intersection_sizes(*prefixes, pair_mask) > 0
        overlap = _intersection_sizes(left, right, pair_mask)
        return pair_mask & (
            (100 + self.percent) * overlap >= self.percent * (left_sizes + right_sizes)
        )


def digest_shingles(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], pair_mask: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for at least the pairs in ``pair_mask`` by multiplying incidence matrices."""
    sizes = np.zeros(pair_mask.shape, np.int64)
    active_masks = (pair_mask.any(axis=1), pair_mask.any(axis=0))
    if not pair_mask.any():
        return sizes
    sides = [
        list(itertools.compress(*side)) for side in zip((left, right), active_masks)
    ]
    common_elements = np.intersect1d(
        *(_distinct(np.concatenate(side)) for side in sides), assume_unique=True
    )
    chunk_size = max(_CELLS_PER_CHUNK // max(map(len, sides)), 1)
    for left_chunk, right_chunk in zip(
        *(_incidence_matrices(side, common_elements, chunk_size) for side in sides)
    ):
        sizes[np.ix_(*active_masks)] += (left_chunk @ right_chunk.T).astype(np.int64)
    return sizes


def _incidence_matrices(
    sets: list[np.ndarray], elements: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` by ``elements``, ``chunk_size`` columns at a time."""
    if not len(elements):
        return
    values = np.concatenate(sets)
    set_idx = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    element_idx = np.minimum(np.searchsorted(elements, values), len(elements) - 1)
    set_idx = set_idx[elements[element_idx] == values]
    element_idx = element_idx[elements[element_idx] == values]
    for start in range(0, len(elements), chunk_size):
        in_chunk = (element_idx >= start) & (element_idx < start + chunk_size)
        matrix = np.zeros(
            (len(sets), min(chunk_size, len(elements) - start)), np.float32
        )
        matrix[set_idx[in_chunk], element_idx[in_chunk] - start] = 1
        yield matrix
