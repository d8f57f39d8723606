"""Tests for best-two-fit sequence packing."""

import itertools
import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from floodrate.llm import queries
from floodrate.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_to_sequences,
    plan_bins,
)
from tests.compare import assert_rows, max_partition_fraction
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    prose,
    read_columns,
    with_conflicting_columns,
)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
    return [(start, ids[start:end]) for start, end in itertools.pairwise(boundaries)]


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


def expand_bin_plan(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        sorted(bin.elements())
        for bin, repeats in plan_bins(Counter(lengths), capacity)
        for _ in range(repeats)
    ]


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer
):
    rows = queries.packed_documents(spark, sample_dir).collect()
    expected = [
        (doc_id, piece_index, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, text in read_columns(sample_dir, "documents", "doc_id", "text")
        for piece_index, (start, ids) in enumerate(
            reference_chunks([*tokenizer.encode(text).ids, 2], 1_024)
        )
    ]
    assert_rows([row[:5] for row in rows], expected)
    assert count_gapless_sequences(rows, 1_024) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 1_024
    )


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    # Greedy packing needs three bins: 5+4, 4+3+2 and 2.
    assert expand_bin_plan([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 24).flatmap(
        lambda size: st.tuples(
            st.lists(st.integers(1, size), max_size=60), st.just(size)
        )
    )
)
def test_histogram_bin_plan_matches_reference_packing(case):
    assert expand_bin_plan(*case) == reference_best_two_fit(*case)


def test_sequences_preserve_tokens_of_edge_case_and_very_long_rows(
    corpus, vocabulary, tokenizer
):
    rows = [
        *EDGE_CASE_ROWS,
        (9, prose(30_000, seed=3)),
        (10, " a" * 15),
        (11, " a" * 16),
    ]
    assigned_df = assign_to_sequences(
        split_into_pieces(
            with_conflicting_columns(corpus(rows)), vocabulary, 16, end_id=7
        ),
        16,
    )
    count_gapless_sequences(assigned_df.collect(), 16)
    actual = []
    for sequence in assemble_sequences(assigned_df).collect():
        spans = itertools.pairwise(itertools.accumulate(sequence.lengths, initial=0))
        actual += [
            (doc_id, bytes(sequence.ids[4 * a : 4 * b]))
            for doc_id, (a, b) in zip(sequence.doc_ids, spans)
        ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7]) for doc_id, text in rows
    ]
    assert_rows(
        actual,
        [
            (doc_id, pack_token_ids(piece))
            for doc_id, ids in encoded
            for _, piece in reference_chunks(ids, 16)
        ],
    )


def test_skewed_lengths_are_balanced_and_result_is_independent_of_partitioning(
    spark, configured
):
    pieces_df = spark.range(20_000).withColumn(
        "length", when(col("id") % 10 > 0, 64).otherwise(col("id") % 61 + 1)
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            max_partition_fraction(
                assign_to_sequences(pieces_df, 64).filter("offset >= 0")
            )
            < 0.4
        )
    assert_rows(
        assign_to_sequences(pieces_df.repartition(7), 64),
        assign_to_sequences(pieces_df, 64).collect(),
    )


def test_empty_corpus_and_invalid_lengths(spark, corpus, vocabulary):
    assert (
        assign_to_sequences(
            split_into_pieces(corpus([]), vocabulary, 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length from 1 to 8"):
        assign_to_sequences(spark.range(8, 10).toDF("length"), 8)
