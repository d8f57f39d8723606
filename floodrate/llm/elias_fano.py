"""Compressed integer sequences that support vectorized random access without full decoding.

Each sequence is stored as one array of 64-bit words, which may be a slice of a memory-mapped file.
"""

import functools

import numpy as np

from floodrate.llm.batches import lengths_to_offsets, run_offsets

# Chunks of this size are word-aligned at any bit width, and their temporary arrays fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 14


class PackedIntegers:
    """A bit-packed array of fixed-width, non-negative integers."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._words = words[1:].view(np.uint64)

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack the lowest ``width`` bits of each value into words. The default width fits the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        word_indices, shifts = _locate(np.arange(_VALUES_PER_CHUNK), width)
        for start in range(0, len(values), _VALUES_PER_CHUNK):
            chunk = (
                values[start : start + _VALUES_PER_CHUNK] & (1 << width) - 1
            ).astype(np.uint64)
            word_indices = word_indices[: len(chunk)]
            shifts = shifts[: len(chunk)]
            out = words[1 + start * width // 64 :]
            np.add.at(out, word_indices, chunk << shifts)
            np.add.at(out[1:], word_indices, chunk >> 64 - shifts)
        return words.view(np.int64)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word_indices, shifts = _locate(places, self.width)
        bits = (
            self._words.take(word_indices) >> shifts
            | self._words[1:].take(word_indices) << 64 - shifts
        )
        return bits.view(np.int64) & (1 << self.width) - 1


class EliasFano:
    """A sorted sequence of n integers up to u, encoded in 2 + log2(u / n) bits per value.

    The low bits of each value are stored verbatim, and the high bits are its *bucket*. Value i sets bit i + bucket of
    a bit vector, so every zero marks the end of a bucket. A read decodes only the words of that vector it needs, once
    each, so it is more efficient to batch lookups of nearby indices or targets.
    """

    def __init__(self, words: np.ndarray):
        self._size, self._last, num_high_words = words[:3].tolist()
        self._high = words[3 : 3 + num_high_words].view("<u8")
        self._low = PackedIntegers(words[3 + num_high_words :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode non-negative, non-decreasing ``values`` as an array of words."""
        last = int(values[-1]) if len(values) else -1
        width = max(last // max(len(values), 1), 1).bit_length() - 1
        bits = np.zeros(((last >> width) + len(values) + 64) // 64 * 64, bool)
        for start in range(0, len(values), _VALUES_PER_CHUNK):
            buckets = values[start : start + _VALUES_PER_CHUNK] >> width
            bits[buckets + np.arange(start, start + len(buckets))] = True
        high = np.packbits(bits, bitorder="little").view("<i8")
        return np.concatenate(
            [[len(values), last, len(high)], high, PackedIntegers.encode(values, width)]
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        if not places.size:
            return places
        indices, buckets = self._unpack(
            _find_words_for_ranks(self._ones_before, places)
        )
        bucket_lookup = np.empty(indices[-1] - indices[0] + 1, np.int64)
        bucket_lookup[indices - indices[0]] = buckets
        return (
            bucket_lookup.take(places - indices[0]) << self._low.width
            | self._low[places]
        )

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        word_indices = _find_words_for_ranks(
            self._zeros_before, targets >> self._low.width
        )
        # If the successor is not in the target's bucket, it is the next value, which may be many words ahead.
        next_word_indices = (
            np.searchsorted(
                self._ones_before[:-1], self._ones_before[word_indices + 1], "right"
            )
            - 1
        )
        word_indices = np.sort(np.append(word_indices, next_word_indices))
        indices, buckets = self._unpack(word_indices[run_offsets(word_indices)[:-1]])
        values = buckets << self._low.width | self._low[indices]
        positions = np.searchsorted(values, targets)
        return (
            np.append(indices, self._size).take(positions),
            np.append(values, -1).take(positions) == targets,
        )

    @functools.cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._high))

    @functools.cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._high) + 1) - self._ones_before

    def _unpack(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode value indices and buckets from the bit vector words at ``word_indices``, which must be ascending."""
        high = self._high[word_indices]
        counts = np.bitwise_count(high)
        bits = np.unpackbits(high.view(np.uint8), bitorder="little").view(bool)
        skipped_bits = 64 * (word_indices - np.arange(len(word_indices)))
        skipped_values = (
            self._ones_before[word_indices] - lengths_to_offsets(counts)[:-1]
        )
        ranks = np.arange(counts.sum(dtype=np.int64))
        return ranks + skipped_values.repeat(counts), np.flatnonzero(bits) - ranks + (
            skipped_bits - skipped_values
        ).repeat(counts)


def _locate(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and bit offset of the value at each index in ``places``."""
    bit_offsets = places * width
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


def _find_words_for_ranks(
    cumulative_counts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each word index i where ``cumulative_counts[i] <= rank <= cumulative_counts[i + 1]`` for some rank."""
    ranks = np.sort(ranks, axis=None)
    if not len(ranks):
        return ranks
    word_indices = np.arange(
        np.searchsorted(cumulative_counts[1:], ranks[0]),
        np.searchsorted(cumulative_counts[:-1], ranks[-1], "right"),
    )
    return word_indices[
        ranks[np.searchsorted(ranks, cumulative_counts[word_indices])]
        <= cumulative_counts[word_indices + 1]
    ]
