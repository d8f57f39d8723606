"""Byte-pair encoding (BPE) and decoding that matches the output of the ``tokenizers`` library.

The symbols of all uncached words in a batch are stored in one flat array. Each iteration merges the lowest-ranked pair
in every word, looking up ranks by binary search over the sorted pair keys. No shuffle is required.

Each function returns one row per input row, so null and duplicate ids are preserved and empty input gives empty output.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floodrate.llm.batches import (
    split_batches_by_bytes,
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    unflatten_lists,
    lengths_to_offsets,
)
from floodrate.llm.corpus import select_texts
from floodrate.llm.splitting import SplitTexts, WordCache
from floodrate.llm.vocabulary import NO_MERGE, Vocabulary

_NO_TOKEN = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id`` and token ``ids``. Null or empty text yields no tokens.

    Special token strings in the text map to their ids, and no extra tokens are added. With ``round_trip``, the ids are
    also decoded into a ``text`` column in the same pass.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches_by_bytes(batches, "text"):
            ids = encoder.encode(batch["text"])
            decoded = {"text": decode_lists(ids, vocabulary)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    return select_texts(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", text string" * round_trip
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": decode_lists(batch["ids"], vocabulary),
                }
            )

    return encoded_df.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class Encoder:
    """Per-task BPE encoder that caches encoded words across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ids_of = WordCache(
            functools.partial(_encode_words, vocabulary=vocabulary)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        pretokenized = SplitTexts(texts, self._vocabulary)
        ids, word_offsets = flatten_lists(self._ids_of(pretokenized.words()))
        return unflatten_lists(ids, word_offsets[pretokenized.first_words])


def decode_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids into a string."""
    ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    data, token_offsets = flatten_bytes(tokens)
    texts = unflatten_bytes(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = flatten_bytes(words)
    # Merges cannot span a byte pair that occurs in no token. Splitting there saves most iterations on long words.
    is_last = np.ones(len(data), bool)
    is_last[:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_last[offsets[1:] - 1] = True
    token_ids = _apply_merges(vocabulary.byte_ids[data], is_last, vocabulary)

    for word_idx in pc.indices_nonzero(
        pc.is_in(words, pa.array(vocabulary.specials.keys(), words.type))
    ).to_pylist():
        token_ids[offsets[word_idx] : offsets[word_idx + 1]] = _NO_TOKEN
        token_ids[offsets[word_idx]] = vocabulary.specials[words[word_idx].as_py()]
    token_starts = np.flatnonzero(token_ids != _NO_TOKEN)
    return unflatten_lists(
        token_ids[token_starts], np.searchsorted(token_starts, offsets)
    )


def _apply_merges(
    symbols: np.ndarray, is_last: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the id of the merged token starting at each position, or ``_NO_TOKEN``. ``is_last`` marks word ends."""
    token_ids = np.full(len(symbols), _NO_TOKEN, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    ranks = np.full(len(symbols), NO_MERGE, np.int32)
    changed = np.ones(len(symbols), bool)
    while len(symbols):
        pair_starts = np.flatnonzero(changed & ~is_last)
        ranks[pair_starts] = vocabulary.ranks(
            symbols[pair_starts], symbols[pair_starts + 1]
        )
        word_offsets = np.append(0, np.flatnonzero(is_last) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
        )
        active = min_ranks != NO_MERGE
        token_ids[positions[~active]] = symbols[~active]

        left = _drop_overlapping_pairs(np.flatnonzero((ranks == min_ranks) & active))
        symbols[left] = vocabulary.merges[ranks[left], 2]
        is_last[left], ranks[left], active[left + 1] = (
            is_last[left + 1],
            NO_MERGE,
            False,
        )
        changed = np.zeros(len(symbols), bool)
        changed[left] = changed[left - 1] = True
        active_idx = np.flatnonzero(active)
        symbols, positions, ranks, is_last, changed = (
            arr[active_idx] for arr in (symbols, positions, ranks, is_last, changed)
        )
    return token_ids


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]
