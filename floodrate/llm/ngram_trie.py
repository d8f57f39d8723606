"""An Elias-Fano trie that stores n-grams of one order and their smoothed probabilities in a single flat file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets", 2017. Each level has
one node per distinct n-gram prefix. *Pointers* give the offset of each node's children in the next level. A child
stores its word's symbol plus the last value of the preceding context, so the whole level is sorted and a word can be
found by a successor search relative to its context.

Smoothing is interpolated absolute discounting: P(w | h) = share(h, w) + weight(h) x P(w | shorter h). Shares
(discounted probabilities) and backoff weights are stored as negative logarithms quantized to integer steps.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from floodrate.llm.batches import lengths_to_offsets, run_offsets
from floodrate.llm.elias_fano import EliasFano, PackedIntegers
from floodrate.llm.ngrams import (
    HASHED,
    Ngrams,
    factorize_ids,
    approximate_argsort,
    sort_keys,
)

DISCOUNT = 0.75
STEPS_PER_DECADE = 128

# Traverse the trie in chunks of adjacent lookups so that the working arrays stay in the CPU cache.
_LOOKUPS_PER_CHUNK = 1 << 14


class SplitContext(NamedTuple):
    """A context whose n-grams span several tries.

    ``total`` is their count across all tries, ``own`` is their count in this trie, and ``distinct`` is the number of
    distinct n-grams.
    """

    words: Sequence[int]
    own: int
    total: int
    distinct: int


class Trie:
    """Reads the output of ``encode_trie`` without decompressing it."""

    def __init__(self, buffer: np.ndarray, split_contexts: Sequence[SplitContext] = ()):
        offsets = buffer[1 : buffer[0] + 1].tolist()
        *sequences, shares, weights = (
            buffer[start:end] for start, end in itertools.pairwise(offsets)
        )
        self._levels = list(itertools.batched(map(EliasFano, sequences), 4))
        self._shares = PackedIntegers(shares)
        self._weights = PackedIntegers(weights)
        self._split_contexts = split_contexts

    def look_up(self, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's share (0 if unseen) and its context's backoff weight (1 if the context is unseen)."""
        symbols = [
            _words_to_symbols(words, *level[:2])
            for words, level in zip(ngrams, self._levels, strict=True)
        ]
        sort_idx = approximate_argsort(sort_keys(symbols))
        share_steps, weight_steps = np.empty((2, len(sort_idx)), np.int16)
        for chunk in np.array_split(sort_idx, len(sort_idx) // _LOOKUPS_PER_CHUNK + 1):
            nodes = np.zeros(len(chunk), np.int64)
            for level_symbols, level in zip(symbols, self._levels):
                contexts = nodes
                nodes = _find_children(nodes, level_symbols.take(chunk), *level[2:])
            share_steps[chunk] = np.where(
                nodes < 0, -1, self._shares[np.maximum(nodes, 0)]
            )
            weight_steps[chunk] = np.where(
                contexts < 0, 0, self._weights[np.maximum(contexts, 0)]
            )

        is_seen = share_steps >= 0
        for split in self._split_contexts:
            in_context = has_context(ngrams, split.words)
            share_steps[in_context] += _quantize(split.total) - _quantize(
                max(split.own, 1)
            )
            weight_steps[in_context] = _quantize(split.total) - _quantize(
                DISCOUNT * split.distinct
            )
        return _dequantize(share_steps) * is_seen, _dequantize(weight_steps)


def encode_trie(ngrams: Ngrams, counts: np.ndarray) -> np.ndarray:
    """Encode ``ngrams`` as a trie in an array of 64-bit words, summing the ``counts`` of duplicate n-grams."""
    words, symbols, cum_counts = _sort_ngrams(ngrams, counts)
    sections, parents, is_node_start = (
        [],
        np.array([0, len(counts)]),
        np.zeros(len(counts) + 1, bool),
    )
    is_node_start[parents] = True
    for level_words, column in zip(words, symbols):
        is_parent_start = is_node_start.copy()
        is_node_start[1:-1] |= column[1:] != column[:-1]
        nodes = np.flatnonzero(is_node_start)
        # The root exists even if it has no children.
        pointers = (
            np.flatnonzero(is_parent_start[nodes])
            if sections
            else np.array([0, len(nodes) - 1])
        )
        # Short ids are dense and hashes are sparse, so they compress better separately.
        sections += map(
            EliasFano.encode, (*_split_short_and_hashed(level_words), pointers)
        )
        sections.append(
            EliasFano.encode(
                _encode_context_relative(column.take(nodes[:-1]) + 1, pointers[:-1])
            )
        )
        contexts, parents = parents, nodes

    total_steps = _quantize(np.diff(cum_counts[contexts]))
    child_counts = np.diff(pointers)
    sections.append(
        PackedIntegers.encode(
            total_steps.repeat(child_counts)
            - _quantize(np.diff(cum_counts[nodes]) - DISCOUNT)
        )
    )
    sections.append(
        PackedIntegers.encode(total_steps - _quantize(DISCOUNT * child_counts))
    )
    offsets = (
        lengths_to_offsets([len(section) for section in sections]) + len(sections) + 2
    )
    return np.concatenate([[len(offsets)], offsets, *sections], dtype="<i8")


def has_context(ngrams: Ngrams, context: Sequence[int]) -> np.ndarray:
    """Return a boolean mask of the ``ngrams`` that have the given ``context``."""
    return np.logical_and.reduce(
        [words == word for words, word in zip(ngrams, context)]
    )


def _sort_ngrams(
    ngrams: Ngrams, counts: np.ndarray
) -> tuple[Sequence[np.ndarray], Ngrams, np.ndarray]:
    """Return the distinct words per position, the sorted n-grams as indices into them, and the cumulative counts."""
    words, symbols = zip(*map(factorize_ids, ngrams))
    sort_idx = np.argsort(sort_keys(symbols))
    return (
        words,
        [column.take(sort_idx) for column in symbols],
        lengths_to_offsets(counts.take(sort_idx)),
    )


def _encode_context_relative(
    symbols: np.ndarray, child_offsets: np.ndarray
) -> np.ndarray:
    """Return a leading 0 followed by each symbol plus the last value of the preceding context."""
    deltas = np.diff(symbols, prepend=symbols[:1])
    child_offsets = child_offsets[: len(symbols)]
    deltas[child_offsets] = symbols[child_offsets]
    return lengths_to_offsets(deltas)


def _split_short_and_hashed(words: np.ndarray) -> list[np.ndarray]:
    return np.split(words, [np.searchsorted(words, HASHED)])


def _words_to_symbols(
    words: np.ndarray, short_ids: EliasFano, hashed_ids: EliasFano
) -> np.ndarray:
    """Map each word to its 1-based symbol in a trie level, or to 0 if the level does not contain it."""
    unique_ids, inverse = factorize_ids(words)
    lookups = (
        sequence.successors(ids)
        for sequence, ids in zip(
            (short_ids, hashed_ids), _split_short_and_hashed(unique_ids)
        )
    )
    symbols, is_known = map(np.concatenate, zip(*lookups))
    return (
        ((symbols + 1 + len(short_ids) * (unique_ids >= HASHED)) * is_known)
        .astype(np.int32)
        .take(inverse)
    )


def _find_children(
    parents: np.ndarray, symbols: np.ndarray, pointers: EliasFano, values: EliasFano
) -> np.ndarray:
    """Return the child node for each (parent, symbol) pair, or -1. Consecutive duplicates are looked up only once."""
    query_offsets = run_offsets(parents << 32 | symbols)
    parents = parents[query_offsets[:-1]]
    symbols = symbols[query_offsets[:-1]]
    valid_idx = np.flatnonzero((parents >= 0) & (symbols > 0))
    parent_offsets = run_offsets(parents[valid_idx])
    contexts = parents[valid_idx[parent_offsets[:-1]]]
    repeats = np.diff(parent_offsets)
    starts, ends = pointers[np.stack([contexts, contexts + 1])]
    positions, is_equal = values.successors(
        values[starts].repeat(repeats) + symbols[valid_idx]
    )

    children = np.full(len(parents), -1)
    children[valid_idx] = (
        positions * (is_equal & (positions <= ends.repeat(repeats))) - 1
    )
    return children.repeat(np.diff(query_offsets))


def _quantize(values: np.ndarray | float) -> np.ndarray:
    steps = np.asarray(np.log10(values) * STEPS_PER_DECADE)
    return np.rint(steps, out=steps).astype(np.int16)


def _dequantize(steps: np.ndarray) -> np.ndarray:
    return (10.0 ** -(np.arange(steps.max(initial=0) + 1) / STEPS_PER_DECADE)).take(
        steps
    )
