"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodrate.llm import near_copies, queries, sql
from floodrate.llm.near_copies import JaccardJoin
from floodrate.llm.shingles import Similarity
from floodrate.llm.tiles import compare_tiles
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = tuple(split_words(text))
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(a: frozenset, b: frozenset, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def reference_components(sets: list[frozenset], percent: int) -> list[int]:
    labels = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            sets[i], sets[j], percent
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters edited to around the similarity threshold, exact duplicates and boilerplate-heavy texts."""
    rng = random.Random(seed)
    boilerplate = prose(60, seed=99)
    texts = [
        f"{boilerplate} {prose(rng.randrange(25), seed=100 + i)}" for i in range(50)
    ]
    for cluster_id in range(12):
        variants = [prose(rng.randrange(1, 150), seed=cluster_id).split()]
        for _ in range(rng.randrange(40)):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(5)):
                index = rng.randrange(len(words) + 1)
                words[index : index + rng.randrange(2)] = [
                    f"x{rng.randrange(999)}"
                ] * rng.randrange(2)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.similar_documents(spark, sample_dir),
        sql.SIMILAR_DOCUMENTS,
        sample_dir,
        "documents",
    )


@pytest.mark.parametrize(
    "width, percent, tile_shingles", [(4, 85, 3_000), (5, 80, 300_000), (1, 95, 5_000)]
)
def test_components_links_and_survivors_match_brute_force(
    corpus, width, percent, tile_shingles
):
    texts = generate_near_duplicates(seed=width)
    sets = [reference_shingles(text, width) for text in texts]
    join = JaccardJoin(corpus(texts), width, percent, tile_shingles)
    labels = reference_components(sets, percent)
    assert_rows(
        join.components(),
        [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)],
    )
    assert_rows(join.survivors(), [(label, texts[label]) for label in set(labels)])

    canonical_ids = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    pairs = itertools.combinations(sorted(set(canonical_ids.values())), 2)
    similar_links = [
        (a, b, False)
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    exact_links = [
        (first_id, doc_id, True)
        for doc_id, first_id in canonical_ids.items()
        if first_id != doc_id
    ]
    assert_rows(join.links(), similar_links + exact_links)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abcA \n", max_size=30), min_size=1, max_size=8),
    st.integers(1, 4),
    st.integers(1, 100),
)
def test_filters_have_no_false_negatives(texts, width, percent):
    similarity = Similarity(width, percent)
    expected_sets = [reference_shingles(text, width) for text in texts]
    sets = similarity.sets_of(pa.array(texts))
    assert [*map(len, sets)] == [*map(len, expected_sets)]
    links = similarity.links(sets, sets, np.ones((len(sets), len(sets)), bool))
    assert links.tolist() == [
        [meets_jaccard_threshold(a, b, percent) for b in expected_sets]
        for a in expected_sets
    ]


def test_threshold_is_inclusive_and_very_long_texts_are_compared_in_full(corpus):
    words = prose(23, seed=1, vocabulary=10**9).split()
    long_text = prose(150_000, seed=2)
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 14 of 17 falls below it.
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[:17]),
        long_text,
        f"{long_text} more",
        long_text + prose(40_000, 3),
    ]
    components_df = JaccardJoin(corpus(texts), width=4, percent=85).components()
    assert_rows(
        components_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 3, 5])
    )


def test_comparison_count_is_linear_for_large_clusters_and_shared_boilerplate(
    corpus, as_if_large, monkeypatch
):
    comparison_counts = []

    def compare_tiles_spy(tiles_df, *args):
        side_counts_df = (
            tiles_df.groupBy("group", "left_block", "right_block")
            .pivot("is_left", [True, False])
            .count()
        )
        comparison_counts.extend(
            row["true"] * row["false"] for row in side_counts_df.collect()
        )
        return compare_tiles(tiles_df, *args)

    monkeypatch.setattr(near_copies, "compare_tiles", compare_tiles_spy)
    page = prose(100, seed=1)
    boilerplate = prose(100, seed=2)
    texts = [f"{page} visit {i}" for i in range(1_000)]
    texts += [f"{boilerplate} {prose(14, seed=i)}" for i in range(1_000, 2_000)]
    components_df = (
        JaccardJoin(corpus(texts), width=4, percent=85)
        .components()
        .select("doc_id", "component_id")
    )
    assert_rows(components_df, enumerate([0] * 1_000 + list(range(1_000, 2_000))))
    assert sum(comparison_counts) < 2 * len(texts)


def test_edge_case_rows(corpus):
    docs_df = with_conflicting_columns(corpus(EDGE_CASE_ROWS))
    join = JaccardJoin(docs_df)
    expected = [
        (
            doc_id,
            len(reference_shingles(text, 5)),
            4 if "two" in (text or "") else doc_id,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(join.components(), expected)
    assert join.survivors().dtypes == docs_df.dtypes
    deduped_rows = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (4, 7)
    ]
    assert_rows(join.survivors().select("doc_id", "text"), deduped_rows)


def test_empty_corpus(corpus):
    join = JaccardJoin(corpus([]))
    assert (
        join.components().collect()
        == join.survivors().collect()
        == join.links().collect()
        == []
    )
