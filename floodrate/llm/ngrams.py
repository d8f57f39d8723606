"""Extract, sort and shard n-grams represented as arrays of word ids."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from floodrate.llm.batches import run_offsets
from floodrate.llm.words import word_hashes

# A token is identified by its 62-bit hash with this flag bit set. The flag alone is the end-of-text token.
HASHED = END = 1 << 62

# Padding id for context positions before the start of a text.
BEGIN = 0

# One array per position: the context words (nearest first, so all orders sort consistently), then the predicted word.
Ngrams = Sequence[np.ndarray]


@dataclass(frozen=True, eq=False)
class ShortIds:
    """Maps the most frequent ``tokens`` (sorted ascending) to small ids. Any other token is its own id.

    Short ids only reduce shuffle and file sizes. Scores do not depend on which tokens have one.
    """

    tokens: np.ndarray
    ids: np.ndarray

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the id of each token."""
        if not len(self.tokens):
            return tokens
        positions = np.minimum(
            np.searchsorted(self.tokens, tokens), len(self.tokens) - 1
        )
        return np.where(self.tokens[positions] == tokens, self.ids[positions], tokens)


class Block:
    """A dictionary-encoded batch of texts. Tokens are *symbols*: indices into ``words``, its sorted distinct ids."""

    def __init__(self, texts: pa.Array, short_ids: ShortIds):
        tokens, self.offsets = tokenize(texts)
        encoded = pa.array(tokens).dictionary_encode()
        unique_tokens, inverse = factorize_ids(encoded.dictionary.to_numpy())
        self.words, symbols = factorize_ids(
            np.append(short_ids.of(unique_tokens), BEGIN)
        )
        self._symbols = symbols[inverse].take(encoded.indices)

    def ngrams(self, order: int) -> Ngrams:
        """Return the symbols of the n-gram ending at each token."""
        shifted = [self._symbols]
        for _ in range(order - 1):
            shifted.append(np.roll(shifted[-1], 1))
            shifted[-1][self.offsets[:-1]] = BEGIN
        return [*shifted[1:], self._symbols]

    def shards(self, ngrams: Ngrams, lower_bounds: np.ndarray) -> np.ndarray:
        """Return the shard id of each symbol-encoded n-gram.

        Each row of ``lower_bounds`` holds the word ids of a shard's first n-gram. Most n-grams are assigned by their
        first word alone. The next word is only needed to break a tie with a shard boundary.
        """
        # Odd keys represent the block's words, and even keys represent the gaps between them.
        bound_keys, *bound_columns = np.searchsorted(
            self.words, lower_bounds.T
        ) + np.searchsorted(self.words, lower_bounds.T, "right")
        keys = 2 * np.arange(len(self.words)) + 1
        bound_idx = np.searchsorted(bound_keys, keys, "right") - 1
        shard_ids = bound_idx.take(ngrams[0])
        ties = np.flatnonzero((bound_keys[bound_idx] == keys).take(ngrams[0]))
        for symbols, bound_symbols in zip(ngrams[1:], bound_columns):
            prefix_ranks = np.searchsorted(bound_keys, bound_keys, "right") - 1
            bound_keys = prefix_ranks << 32 | bound_symbols
            keys = shard_ids[ties] << 32 | 2 * symbols[ties] + 1
            shard_ids[ties] = bound_idx = np.searchsorted(bound_keys, keys, "right") - 1
            ties = ties[np.flatnonzero(bound_keys[bound_idx] == keys)]
        return shard_ids


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of tokens, with ``END`` appended to each text, and the text offsets."""
    hashes, offsets = word_hashes(texts)
    return np.insert(
        (hashes >> 2).view(np.int64) | HASHED, offsets[1:], END
    ), offsets + np.arange(len(offsets))


def truncate_context(ngrams: Ngrams, order: int) -> Ngrams:
    """Reduce ``ngrams`` to the given ``order`` by dropping the most distant context words."""
    return [*ngrams[: order - 1], ngrams[-1]]


def sort_keys(symbols: Ngrams) -> np.ndarray:
    """Return an order-preserving integer key for each n-gram in ``symbols``."""
    keys = symbols[0].astype(np.int64)
    for column in symbols[1:]:
        if _max_bit_length(keys) + (bits := _max_bit_length(column)) > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys <<= bits
        keys |= column
    return keys


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices using the leading key bits that fit beside an index. Much faster than ``argsort``."""
    bits = len(keys).bit_length()
    return (
        np.sort(
            keys >> max(_max_bit_length(keys) + bits - 63, 0) << bits
            | np.arange(len(keys))
        )
        & (1 << bits) - 1
    )


def distinct_ngrams(symbols: Ngrams) -> tuple[Ngrams, np.ndarray]:
    """Return the sorted distinct n-grams in ``symbols`` and their counts."""
    keys, widths = sort_keys(symbols), [*map(_max_bit_length, symbols)]
    if sum(widths) > 63:
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        return [column[first_idx] for column in symbols], counts
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return [
        keys >> sum(widths[i + 1 :]) & (1 << bits) - 1 for i, bits in enumerate(widths)
    ], np.diff(offsets)


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``ids`` and each input's index into them. Only hashed ids require a sort."""
    hashed_idx = np.flatnonzero(ids >= HASHED)
    slots = ids.copy()
    slots[hashed_idx] = 0
    num_short_slots, (rare_ids, rare_inverse) = slots.max(initial=0) + 1, np.unique(
        ids[hashed_idx], return_inverse=True
    )
    slots[hashed_idx] = num_short_slots + rare_inverse
    is_used = np.zeros(num_short_slots + len(rare_ids), bool)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    codes = np.empty(len(is_used), np.int32)
    codes[used_slots] = np.arange(len(used_slots))
    return np.append(
        used_slots[: len(used_slots) - len(rare_ids)], rare_ids
    ), codes.take(slots)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
