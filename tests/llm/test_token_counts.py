"""Tests for prefix token counts, checked by encoding every prefix with the tokenizer library."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from floodrate.llm import queries
from floodrate.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    measure_against_budget,
    prefix_counts,
    tokens_in_prefix,
)
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    prose,
    read_columns,
    edge_case_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def counter(vocabulary) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def count_prefix_tokens(tokenizer, text: str) -> list[int]:
    return [len(tokenizer.encode(text[:length])) for length in range(len(text) + 1)]


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    texts = dict(read_columns(sample_dir, "documents", "doc_id", "text"))
    rows = queries.token_budgets(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        n_tokens = len(tokenizer.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            n_tokens,
            n_tokens > 512,
        )
        assert len(tokenizer.encode(text[: row.fit_chars])) == row.fit_tokens <= 512
        assert (
            row.fit_chars == len(text)
            or len(tokenizer.encode(text[: row.fit_chars + 1])) > 512
        )


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
@example(
    [
        "a" * 70,
        "=" * 200,
        " " * 40 + "x",
        "\n\nx",
        "we're",
        " <|endoftext|><|endoftext|>",
        "internationalization",
    ]
)
def test_batched_prefix_counts_match_reference_tokenizer(counter, tokenizer, texts):
    tables = [table.tolist() for table in counter.tables(pa.array(texts))]
    assert tables == [count_prefix_tokens(tokenizer, text) for text in texts]


def test_prefix_lookups_handle_non_monotonic_counts(corpus, vocabulary, tokenizer):
    text = "the extraordinary responsibilities"
    counts = count_prefix_tokens(tokenizer, text)
    assert counts != sorted(counts)
    lookups_df = prefix_counts(corpus([text]), vocabulary).withColumn(
        "n", explode(sequence(lit(0), lit(40)))
    )
    counts_col, n = col("counts"), col("n")
    assert_rows(
        lookups_df.select(
            n, tokens_in_prefix(counts_col, n), longest_prefix_within(counts_col, n)
        ),
        [
            (
                n,
                counts[min(n, len(text))],
                max(i for i, count in enumerate(counts) if count <= n),
            )
            for n in range(41)
        ],
    )


def test_very_long_texts_and_words(corpus, vocabulary, tokenizer):
    texts = [prose(500_000, seed=2), "ab" * 100_001, "\n" * 50_001 + "x"]
    result_df = measure_against_budget(corpus(texts), vocabulary, 512).select(
        "doc_id", "n_tokens"
    )
    assert_rows(result_df, enumerate(len(tokenizer.encode(text)) for text in texts))


def test_edge_case_rows_and_empty_corpus(corpus, vocabulary, tokenizer):
    result_df = measure_against_budget(
        with_conflicting_columns(corpus(EDGE_CASE_ROWS)), vocabulary, limit=3
    )
    sizes = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        result_df.drop("fit_chars", "fit_tokens"),
        [(*row, row[-1] > 3) for row in sizes],
    )
    assert measure_against_budget(corpus([]), vocabulary, 3).collect() == []
