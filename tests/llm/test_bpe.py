"""Tests for BPE encoding and decoding against the reference tokenizer."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodrate.llm import queries
from floodrate.llm.bpe import Encoder, decode, decode_lists, encode
from floodrate.llm.splitting import WordCache
from floodrate.llm.vocabulary import load_vocabulary
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    prose,
    read_columns,
    edge_case_texts,
    with_conflicting_columns,
)


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in read_columns(sample_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(queries.encoding_round_trip(spark, sample_dir), expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=6))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids = Encoder(vocabulary).encode(pa.array(texts))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert decode_lists(ids, vocabulary).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_matches_reference_tokenizer(vocabulary, tokenizer, id_lists):
    decoded = decode_lists(pa.array(id_lists, pa.list_(pa.int32())), vocabulary)
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_words_and_special_tokens_do_not_cross_text_boundaries(vocabulary, tokenizer):
    texts = ["<|endof", "text|>", "it'", "s ", "we'r", "e"]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_encodes_very_long_texts_and_words(corpus, vocabulary, tokenizer):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    texts = [prose(500_000, seed=1), "a" * 300_001, " " * 100_000 + "x", long_word]
    assert_rows(
        encode(corpus(texts), vocabulary),
        enumerate(tokenizer.encode(text).ids for text in texts),
    )


def test_edge_case_rows_round_trip(corpus, vocabulary):
    encoded_df = encode(with_conflicting_columns(corpus(EDGE_CASE_ROWS)), vocabulary)
    assert_rows(
        decode(encoded_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert decode(encode(corpus([]), vocabulary), vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999, 65])], "doc_id long, ids array<int>"
    )
    assert_rows(decode(encoded_df, vocabulary), [(1, ""), (2, "ab")])


def test_word_cache_computes_only_cache_misses():
    calls = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        calls.append(words.to_pylist())
        return pa.array([[len(word)] for word in calls[-1]], pa.list_(pa.int32()))

    cache = WordCache(compute_lengths, max_bytes=3)
    words = pa.array([b"a", b"bb", b"a", b"ccc"], pa.large_binary())
    assert cache(words).to_pylist() == cache(words).to_pylist() == [[1], [2], [1], [3]]
    assert calls == [[b"a", b"bb", b"ccc"], [b"ccc"]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
