"""Tests for nearest-neighbour search against a brute-force NumPy reference."""

import functools
import math

import numpy as np
import pytest

from floodrate.llm import queries
from floodrate.llm.cross_polytope import CrossPolytopes, hadamard
from floodrate.llm.neighbours import measure_recall, nearest_neighbours
from tests.compare import assert_rows
from tests.llm.samples import read_columns, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: range
) -> float:
    """Validate neighbour scores and ranking, then return recall@5. IDs are row indices into ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert {row.query_id for row in results} == set(query_ids)
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(query_ids))


def test_query_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_columns(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    results = queries.embedding_neighbours(spark, sample_dir).collect()
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(vectors), 50)) >= 0.9
    )


def test_sampled_recall_holds_for_full_query_set_with_skewed_bucket(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6_000, 24))
    vectors[:2_000] = vectors[0] + 0.01 * rng.normal(size=(2_000, 24))
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 5, sample_queries=100, tile_numbers=150 * 24
    )
    recall = validate_and_compute_recall(
        result_df.collect(), vectors, range(0, 6_000, 10)
    )
    assert 0.9 <= recall < 1
    assert measure_recall(
        result_df, vectors_df, queries_df, 5, sample_queries=600
    ) == pytest.approx(recall)


def test_fast_transform_matches_hadamard_matrix():
    matrix = functools.reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    assert np.allclose(hadamard(np.eye(16)), matrix)


@pytest.mark.parametrize("dimension, bits", [(1, 1), (5, 3), (8, 9), (64, 10)])
def test_probes_start_at_own_bucket_and_cover_all_buckets(dimension, bits):
    lsh = CrossPolytopes(dimension, bits, 2, seed=0)
    vectors = np.random.default_rng(1).normal(size=(20, dimension))
    probes = lsh.probes(vectors, 2**bits)
    assert np.array_equal(probes[:, :, 0], lsh.buckets(vectors))
    assert np.array_equal(probes[:, :, :2], lsh.probes(vectors, 2))
    assert all(sorted(buckets.ravel()) == list(range(2 << bits)) for buckets in probes)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(400)], VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 300)"), 3, tile_numbers=50 * 3
    ).drop("score")
    assert_rows(
        result_df,
        [(1, 1, 0), (1, 2, 2), (1, 3, 3), (300, 1, 0), (300, 2, 1), (300, 3, 2)],
    )


def test_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300]),
        (2, [-1e-300]),
        (3, [0.0, 0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5)
    assert_rows(result_df, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 3, 0.0), (0, 3, 2, -1.0)])


def test_returns_no_neighbours_for_empty_inputs_or_single_vector(spark):
    single_df = spark.createDataFrame([(0, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (single_df.limit(0), single_df.limit(0)),
        (single_df, single_df.limit(0)),
        (single_df, single_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df, 5).collect() == []
