r"""Vectorized BPE pre-tokenization: split a batch of texts into the words within which merges apply.

Words are the special tokens and, between them, the matches of the standard byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on neighboring characters, so array comparisons replace the regex search.
"""

import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from floodrate.llm.batches import unflatten_bytes, flatten_bytes
from floodrate.llm.vocabulary import BLANK, Vocabulary

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
WORD_CACHE_BYTES = 2 << 20

_SPACE, _APOSTROPHE = b" '"
_MAX_WHITESPACE_CHAR_BYTES = 3


class SplitTexts:
    """Pre-tokenized texts: a flat ``data`` buffer, split into texts by ``text_offsets``, words by ``word_offsets``."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._kinds = _classify_bytes(self.data, vocabulary.character_kinds)
        self._specials = _find_special_tokens(
            self.data, self.text_offsets, list(vocabulary.specials)
        )
        self.word_offsets = np.flatnonzero(self._word_starts())
        self.first_words = np.searchsorted(self.word_offsets, self.text_offsets)

    def words(self) -> pa.Array:
        """Return the words of all texts. Text i covers the slice from ``first_words[i]`` to ``first_words[i + 1]``."""
        return unflatten_bytes(self.data, self.word_offsets)

    def character_starts(self) -> np.ndarray:
        """Return a mask of the offsets in ``data``, including its end, that are UTF-8 character boundaries."""
        return np.append(self.data & 0xC0 != 0x80, True)

    def unsettled_ends(self) -> np.ndarray:
        """Return the offsets where truncating a text may change how its last two words are split.

        These fall just after a run of several whitespace characters, inside a contraction, or inside a special token.
        """
        starts = self.word_offsets[:-1]
        ends_whitespace_run = (self._kinds[starts] == BLANK) & (
            self._kinds[starts - 1] == BLANK
        )
        starts = starts[ends_whitespace_run | (self.data[starts] == _APOSTROPHE)]
        needs_resplit = np.zeros(len(self.data) + _MAX_WHITESPACE_CHAR_BYTES, bool)
        needs_resplit[
            starts[:, None] + np.arange(1, _MAX_WHITESPACE_CHAR_BYTES + 1)
        ] = True
        for start, end in self._specials:
            needs_resplit[start + 1 : end] = True
        return np.flatnonzero(
            needs_resplit[: len(self.data) + 1] & self.character_starts()
        )

    def _word_starts(self) -> np.ndarray:
        data = self.data
        is_whitespace = self._kinds == BLANK
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[self.text_offsets] = True
        hard_boundaries[self._specials.ravel()] = True

        # A word starts where the character class changes, but includes one leading space.
        starts = hard_boundaries.copy()
        starts[1:-1] |= (self._kinds[1:] != self._kinds[:-1]) & (data[:-1] != _SPACE)

        # Split off the last character of a whitespace run when non-whitespace follows.
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        starts[:-2] |= is_last_whitespace & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_whitespace & (data[:-1] >= 0x80))
        starts[
            np.where(
                data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
            )
        ] = True

        apostrophes = np.flatnonzero((data == _APOSTROPHE) & starts[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True

        for start, end in self._specials:
            starts[start + 1 : end] = False
        return starts


class WordCache:
    """Memoizes ``compute``, which maps each word in an array to a list of integers.

    The first words seen are cached, up to ``max_bytes``. A corpus's frequent words appear early enough to be included.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        num_to_cache = (
            np.searchsorted(
                flatten_bytes(encoded.dictionary)[1], self._max_bytes, "right"
            )
            - 1
        )
        self._words, self._results = (
            encoded.dictionary[:num_to_cache],
            results[:num_to_cache],
        )
        return results.take(encoded.indices[num_cached:])


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = char_classes.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    codepoints = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        char_classes[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
    )
    return byte_classes


def _find_special_tokens(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: list[bytes]
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = (
        itertools.pairwise(text_offsets)
        if special_tokens and pattern.search(data)
        else ()
    )
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
