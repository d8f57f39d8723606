"""Rerank candidates by exact cosine similarity to their queries within a single task."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from floodrate.llm.batches import flatten_lists, positions_in_runs, run_offsets

# Well above the rounding error of a matrix product, which varies with a pair's position in the matrix.
_TOLERANCE = 1e-12
_ELEMENTS_PER_CHUNK = 1 << 21


class Vectors:
    """A batch of ``vec_id`` and ``embedding`` rows, with embeddings as doubles zero-padded to ``dimension``."""

    def __init__(self, table: pa.Table, dimension: int):
        flat_values, offsets = flatten_lists(table["embedding"].combine_chunks())
        values = np.zeros((len(table), dimension))
        values[np.arange(dimension) < np.diff(offsets)[:, None]] = flat_values
        self.ids = table["vec_id"].to_numpy()
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]

    def contenders(self, k: int) -> np.ndarray:
        """Return a mask of rows eligible for a top ``k``. Among identical vectors, only the k + 1 smallest ids are."""
        row_bytes = self.values.view(
            f"V{self.values.shape[1] * self.values.itemsize}"
        ).ravel()
        group_id_pairs = np.stack(
            [np.unique(row_bytes, return_inverse=True)[1], self.ids], axis=1
        )
        distinct_pairs, first_indices = np.unique(
            group_id_pairs, axis=0, return_index=True
        )
        is_eligible = np.zeros(len(self.ids), bool)
        is_eligible[first_indices[_positions_in_groups(distinct_pairs[:, 0]) <= k]] = (
            True
        )
        return is_eligible


def find_top_k_matches(
    queries: Vectors,
    candidates: Vectors,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and cosine similarities for each query's ``k`` nearest neighbors.

    Each block pairs query indices with their candidate indices. Candidates with the query's own id are excluded, and
    ties are broken by the smaller id. A pair's similarity is bitwise identical wherever it is computed.
    """
    top_scores = np.full((len(queries.ids), k), -2.0)
    is_eligible = candidates.contenders(k)
    shortlist = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    blocks = ((q_idx, c_idx[is_eligible[c_idx]]) for q_idx, c_idx in blocks)
    for q_idx, c_idx in (
        (chunk, c_idx)
        for q_idx, c_idx in blocks
        for chunk in _split_into_chunks(q_idx, len(c_idx))
    ):
        approx_scores = queries.units[q_idx] @ candidates.units[c_idx].T
        approx_scores[queries.ids[q_idx, None] == candidates.ids[c_idx]] = -np.inf
        top_scores[q_idx] = np.partition(
            np.hstack([top_scores[q_idx], approx_scores]), -k, axis=1
        )[:, -k:]
        i, j = np.nonzero(approx_scores >= top_scores[q_idx, :1] - _TOLERANCE)
        shortlist.append((q_idx[i], c_idx[j], approx_scores[i, j]))
    q_idx, c_idx, approx_scores = map(np.concatenate, zip(*shortlist))
    meets_cutoff = approx_scores >= top_scores[q_idx, 0] - _TOLERANCE
    q_idx, c_idx = q_idx[meets_cutoff], c_idx[meets_cutoff]

    chunks = _split_into_chunks(np.arange(len(c_idx)), candidates.values.shape[1])
    products = np.concatenate(
        [
            (queries.values[q_idx[ix]] * candidates.values[c_idx[ix]]).sum(axis=1)
            for ix in chunks
        ]
    )
    cosines = products / (queries.norms[q_idx] * candidates.norms[c_idx])
    order = np.lexsort((candidates.ids[c_idx], -cosines, q_idx))
    top_k = order[_positions_in_groups(q_idx[order]) < k]
    return q_idx[top_k], c_idx[top_k], cosines[top_k]


def _split_into_chunks(items: np.ndarray, elements_per_item: int) -> list[np.ndarray]:
    return np.array_split(
        items, len(items) * elements_per_item // _ELEMENTS_PER_CHUNK + 1
    )


def _positions_in_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return positions_in_runs(np.diff(run_offsets(sorted_keys)))
