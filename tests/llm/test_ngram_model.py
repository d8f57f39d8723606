"""Tests for the n-gram model against a dictionary-based reference implementation."""

import bisect
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodrate.llm import queries
from floodrate.llm.elias_fano import EliasFano
from floodrate.llm.ngram_model import open_model, train_model
from floodrate.llm.ngram_scoring import score_documents
from floodrate.llm.ngram_trie import Trie, encode_trie
from floodrate.llm.ngrams import distinct_ngrams
from floodrate.llm.packets import pack, unpack
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    prose,
    read_columns,
    with_conflicting_columns,
    split_words,
)

numbers = st.integers(0, 40) | st.integers(0, 5_000) | st.integers(0, 2**63 - 1)


class ReferenceModel:
    """Reference n-gram model using interpolated absolute discounting.

    With ``rounded``, numerators and denominators are quantised on a log scale with 128 steps per decade.
    """

    def __init__(self, texts: list[str | None], order: int, rounded: bool = True):
        self.order = order
        self.rounded = rounded
        self.followers = defaultdict(Counter)
        self.totals = Counter()
        for text in texts:
            for history, token in self._predictions(text):
                for start in range(order):
                    self.followers[history[start:]][token] += 1
                    self.totals[history[start:]] += 1

    def row(self, text: str | None) -> tuple[int, int, float, float]:
        unigrams, token_stats = self.followers[()], []
        for history, token in self._predictions(text):
            base_prob = prob = (unigrams[token] + 0.5) / (
                self.totals[()] + 0.5 * (len(unigrams) + 1)
            )
            for context in (
                history[start:] for start in reversed(range(self.order - 1))
            ):
                if total := self._stored(self.totals[context]):
                    counts = self.followers[context]
                    discounted = self._stored(max(counts[token] - 0.75, 0))
                    backoff = self._stored(0.75 * len(counts))
                    prob = (discounted + backoff * prob) / total
            token_stats.append(
                (
                    1,
                    int(unigrams[token] > 0),
                    math.log10(base_prob),
                    math.log10(min(prob, 1)),
                )
            )
        return tuple(map(sum, zip(*token_stats)))

    def _stored(self, value: float) -> float:
        return (
            10 ** (round(128 * math.log10(value)) / 128)
            if value and self.rounded
            else value
        )

    def _predictions(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = (*[" begin"] * (self.order - 1), *split_words(text), " end")
        return [
            (tokens[end - self.order + 1 : end], tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]


def assert_scores(actual: list, rows: list[tuple], reference: ReferenceModel) -> None:
    def sort_rows(scored_rows: list) -> list:
        return sorted(scored_rows, key=lambda row: (str(row[0]), row[1]))

    expected = [(doc_id, *reference.row(text)) for doc_id, text in rows]
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert row[:3] == expected_row[:3] and row[3] == pytest.approx(
            expected_row[3], rel=1e-11
        )
        assert row[4] == pytest.approx(expected_row[4], abs=1e-6 * row[1])


def test_query_matches_reference_model(spark, sample_dir):
    rows = read_columns(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], order=3
    )
    actual = queries.document_likelihoods(spark, sample_dir).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference.totals[()]}
    assert_scores(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in actual
        ],
        rows,
        reference,
    )


@pytest.mark.parametrize(
    "order, shard_tokens, short_ids", [(2, 300, 1_000), (3, 250, 5), (4, 900, 0)]
)
def test_sharding_preserves_scores_with_skewed_bigrams(
    corpus, tmp_path, order, shard_tokens, short_ids
):
    rng = random.Random(0)
    texts = [
        " ".join(f"of the w{rng.randrange(150)} v{rng.randrange(9)}" for _ in range(15))
        for _ in range(60)
    ]
    model = train_model(
        corpus(texts[:45]), str(tmp_path), order, shard_tokens, short_ids
    )
    assert (
        all(len(shards.firsts) > 1 for shards in model.shards)
        and len(model.short_ids.tokens) <= short_ids
    )
    actual = score_documents(corpus(texts), model).collect()
    assert_scores(actual, list(enumerate(texts)), ReferenceModel(texts[:45], order))


def test_saved_model_prefers_seen_word_order_with_low_quantisation_error(
    spark, corpus, tmp_path
):
    training = ["the cat sat on the mat", "the dog sat on the rug"]
    texts = ["The dog sat on the mat", "mat the on sat"]
    train_model(corpus(training), str(tmp_path))
    fluent, shuffled = sorted(
        score_documents(corpus(texts), open_model(spark, str(tmp_path))).collect()
    )
    assert fluent.score > fluent.base_score and shuffled.score < shuffled.base_score
    exact_score = ReferenceModel(training, 3, rounded=False).row(texts[0])[-1]
    assert fluent.score == pytest.approx(exact_score, abs=0.008 * fluent.n_tokens)


def test_edge_case_and_very_long_rows(corpus, tmp_path):
    rows = [*EDGE_CASE_ROWS, (9, prose(100_000, seed=5))]
    docs_df = with_conflicting_columns(corpus(rows))
    actual = score_documents(docs_df, train_model(docs_df, str(tmp_path))).collect()
    assert_scores(actual, rows, ReferenceModel([text for _, text in rows], 3))


def test_empty_corpora(corpus, tmp_path):
    model = train_model(corpus([]), str(tmp_path))
    assert_rows(score_documents(corpus(["all unseen"]), model), [(0, 3, 0, 0.0, 0.0)])
    assert score_documents(corpus([]), model).collect() == []


def test_probabilities_and_backoff_weight_sum_to_one_per_context():
    rng = np.random.default_rng(0)
    contexts, words = rng.zipf(1.5, (2, 20_000)) % 300
    trie = Trie(encode_trie([contexts, words], np.ones(20_000, int)))
    probs, weights = (
        array.reshape(301, 300)
        for array in trie.look_up(np.divmod(np.arange(301 * 300), 300))
    )
    assert probs.sum(axis=1) + weights[:, 0] == pytest.approx(np.ones(301), abs=0.02)


@settings(max_examples=300, deadline=None)
@given(st.lists(numbers, max_size=200).map(sorted), st.lists(numbers, max_size=30))
def test_elias_fano_access_and_successors(values, extra_targets):
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    targets = values + extra_targets
    indices, is_equal = sequence.successors(np.array(targets, np.int64))
    assert sequence[np.arange(len(values))].tolist() == values
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 << 6, 100_000))
    assert 8 * EliasFano.encode(values).nbytes <= (2 + 6.01) * len(values)


@given(st.lists(st.tuples(numbers, numbers), max_size=20), st.integers(0, 20))
def test_pack_unpack_round_trip(rows, split):
    columns = np.array(rows, np.int64).reshape(-1, 2).T.copy()
    split = min(split, len(rows))
    packets = pack(list(columns), np.array([0, split, len(rows)]))
    assert np.array_equal(unpack(packets, 2), columns) and np.array_equal(
        unpack(packets[1:], 2), columns[:, split:]
    )


def test_elias_fano_searches_across_gaps_in_long_clustered_sequences():
    randint = np.random.default_rng(0).integers
    values = np.sort(randint(0, 9, 70_000) * 10**9 + randint(0, 10**6, 70_000))
    sequence = EliasFano(EliasFano.encode(values))
    indices = randint(0, len(values), 300)
    assert (sequence[indices] == values[indices]).all()
    for targets in (
        values[indices],
        values[indices] + 1,
        randint(0, 10**10, 300),
        randint(0, 10**10, 1),
    ):
        actual, is_equal = sequence.successors(targets)
        assert (actual == np.searchsorted(values, targets)).all() and (
            is_equal == np.isin(targets, values)
        ).all()


@pytest.mark.parametrize("spacing", [1, 1 << 27])
def test_ngram_counts_are_correct_with_and_without_integer_packing(spacing):
    symbols = np.random.default_rng(0).integers(0, 6, (3, 500)) * spacing
    ngrams, counts = distinct_ngrams(symbols)
    assert list(zip(zip(*ngrams), counts)) == sorted(Counter(zip(*symbols)).items())
