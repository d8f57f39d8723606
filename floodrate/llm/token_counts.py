"""Exact BPE token counts for every prefix of a text, computed by dynamic programming.

Dropping the last token of an encoding leaves the encoding of a shorter prefix. So with ``last[i]`` as the last token of
the i-byte prefix, ``count[i] = count[i - len(last[i])] + 1``, and ``last[i]`` is derived from earlier entries. The
table supports token budget checks and truncation without re-encoding. Counts are not necessarily monotonic: one more
character can merge two tokens into one.

Each function returns one row per input row, so null and duplicate ids are preserved and empty input gives empty output.
Null text is treated as empty and has no tokens. Runtime is linear in text length, and no shuffle is needed.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, size, transform, when

from floodrate.llm.batches import (
    split_batches_by_bytes,
    flatten_bytes,
    flatten_lists,
    unflatten_lists,
    lengths_to_offsets,
    positions_in_runs,
)
from floodrate.llm.corpus import select_texts
from floodrate.llm.splitting import SplitTexts, WordCache
from floodrate.llm.vocabulary import NO_MERGE, Vocabulary

_STEP_CACHE_SIZE = 1 << 17
_BUDGET_COLUMNS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"


def prefix_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``counts``, where ``counts[k]`` is the token count of the first k code points.

    Store the result to query it later with ``tokens_in_prefix`` and ``longest_prefix_within``.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary)
        for batch in split_batches_by_bytes(batches, "text"):
            counts = pa.array(counter.tables(batch["text"]), pa.list_(pa.int32()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "counts": counts})

    return select_texts(docs).mapInArrow(
        count_batches, "doc_id long, counts array<int>"
    )


def tokens_in_prefix(counts: Column, num_chars: Column) -> Column:
    """Return the token count of the first ``num_chars`` code points, or of the whole text if it is shorter."""
    return get(counts, least(num_chars, size(counts) - 1))


def longest_prefix_within(counts: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens; null for a negative budget."""
    return array_max(
        transform(
            counts, lambda num_tokens, num_chars: when(num_tokens <= budget, num_chars)
        )
    )


def measure_against_budget(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, an ``over_limit`` flag and the truncation point for each text.

    The longest prefix within ``limit`` tokens has ``fit_chars`` code points and ``fit_tokens`` tokens. Results are
    computed from the prefix table inside the task, which avoids transferring four bytes per character.
    """
    if limit < 0:
        raise ValueError("The token limit must not be negative")

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary)
        for batch in split_batches_by_bytes(batches, "text"):
            tables = counter.tables(batch["text"])
            totals = np.array([table[-1] for table in tables], np.int64)
            fit_chars = np.array(
                [np.flatnonzero(table <= limit)[-1] for table in tables]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": totals,
                    "over_limit": totals > limit,
                    "fit_chars": fit_chars,
                    "fit_tokens": np.array(
                        [table[length] for table, length in zip(tables, fit_chars)],
                        np.int64,
                    ),
                }
            )

    return select_texts(docs).mapInArrow(measure_batches, _BUDGET_COLUMNS)


class PrefixCounter:
    """Builds prefix count tables within one task. The recurrence runs only on uncached words; the rest is vectorized."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._byte_ids = vocabulary.byte_ids.tolist()
        self._lengths = pc.binary_length(vocabulary.tokens).to_pylist()
        ranked_merges = list(enumerate(vocabulary.merges.tolist()))
        self._merge_of = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in ranked_merges
        }
        self._origin_of = {
            merged: (rank, right) for rank, (_, right, merged) in ranked_merges
        }
        self._grown = functools.lru_cache(_STEP_CACHE_SIZE)(self._grow)
        self._counts_of = WordCache(self._count_words)

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return, for each text, the token counts of its first 0, 1, 2, ... code points."""
        split = SplitTexts(texts, self._vocabulary)
        in_word_counts, token_offsets = self._count(split)
        counts = np.append(
            np.int32(0),
            in_word_counts + np.repeat(token_offsets[:-1], np.diff(split.word_offsets)),
        )

        # Where truncation would change the trailing words, re-split them and count them through the word cache.
        ends = split.unsettled_ends()
        first_words = split.first_words[np.searchsorted(split.text_offsets, ends) - 1]
        tail_first_words = np.maximum(
            np.searchsorted(split.word_offsets, ends) - 3, first_words
        )
        tails = [
            split.data[start:end].tobytes()
            for start, end in zip(split.word_offsets[tail_first_words], ends)
        ]
        tails = SplitTexts(pa.array(tails, pa.large_binary()), self._vocabulary)
        counts[ends] = token_offsets[tail_first_words] + np.diff(
            self._count(tails)[1][tails.first_words]
        )

        is_char_boundary = split.character_starts()
        spans = map(slice, split.text_offsets[:-1], split.text_offsets[1:] + 1)
        return [
            counts[span][is_char_boundary[span]] - counts[span.start] for span in spans
        ]

    def _count(self, split: SplitTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the word prefix ending at each byte, and the token offset of each word."""
        in_word_counts, _ = flatten_lists(self._counts_of(split.words()))
        return in_word_counts, lengths_to_offsets(
            in_word_counts[split.word_offsets[1:] - 1]
        ).astype(np.int32)

    def _count_words(self, words: pa.Array) -> pa.ListArray:
        """Compute each word's prefix counts, in sorted order to reuse the entries shared with the previous word."""
        order = pc.sort_indices(words)
        words = words.take(order)
        last_tokens = [None]
        counts = [0]
        all_counts = []
        data, offsets = flatten_bytes(words)
        for word, prefix_length in zip(
            words.to_pylist(), _common_prefix_lengths(data, offsets).tolist()
        ):
            del last_tokens[prefix_length + 1 :], counts[prefix_length + 1 :]
            self._extend(last_tokens, counts, word[prefix_length:])
            all_counts += (
                [1] * len(word) if word in self._vocabulary.specials else counts[1:]
            )
        return unflatten_lists(np.array(all_counts, np.int32), offsets).take(
            np.argsort(order)
        )

    def _extend(
        self, last_tokens: list[int | None], counts: list[int], suffix: bytes
    ) -> None:
        """For each byte of ``suffix``, append the last token and token count of the prefix ending at that byte."""
        byte_ids = self._byte_ids
        lengths = self._lengths
        next_merge = self._grown
        for end, byte in enumerate(suffix, start=len(last_tokens)):
            token, start = byte_ids[byte], end - 1
            while (
                start and (merged := next_merge(last_tokens[start], token)) is not None
            ):
                token, start = merged, end - lengths[merged]
            last_tokens.append(token)
            counts.append(counts[start] + 1)

    def _grow(self, prev_token: int, token: int) -> int | None:
        """Return what ``token`` next merges into after a prefix whose encoding ends in ``prev_token``, or None.

        As that prefix is encoded, its last token moves up the right spine of ``prev_token``'s merge tree. ``token``
        merges with the earliest such node for which that merge ranks before the merge that consumes the node.
        """
        result = None
        parent_rank = NO_MERGE
        node = prev_token
        while node is not None:
            rank, merged = self._merge_of.get((node, token), (NO_MERGE, None))
            if rank < parent_rank:
                result = merged
            parent_rank, node = self._origin_of.get(node, (None, None))
        return result


def _common_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte length of each word's common prefix with the previous word. Words must be non-empty."""
    lengths = np.diff(offsets)
    positions = positions_in_runs(lengths)
    prev_lengths = np.append(0, lengths)[:-1].repeat(lengths)
    is_same = (positions < prev_lengths) & (
        data == data[np.arange(len(data)) - prev_lengths]
    )
    return np.minimum.reduceat(
        np.where(is_same, lengths.repeat(lengths), positions), offsets[:-1]
    )
