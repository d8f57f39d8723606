"""Tests for exact deduplication."""

from pyspark.sql.functions import lit

from floodrate.llm import queries, sql
from floodrate.llm.__main__ import main
from floodrate.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.compare import assert_rows, get_final_plan, max_partition_fraction
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    prose,
    with_conflicting_columns,
)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir),
        sql.EXACT_DUPLICATES,
        sample_dir,
        "documents",
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(corpus):
    docs_df = corpus(["ab", "a b", "a\x0bb", "Ab", "a\xa0b", "é", "é "])
    assert_rows(
        find_duplicates(docs_df).drop("text_sha256"),
        [
            (0, 1, 3, False),
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ]
        + [(5, 6, 2, False), (6, 6, 2, True)],
    )


def test_hash_collisions_are_not_treated_as_duplicates(corpus):
    def constant_hash(_):
        return lit(b"collision")

    docs_df = corpus(["a", "b", " a", "c"])
    assert_rows(
        find_duplicates(docs_df, constant_hash), find_duplicates(docs_df).collect()
    )
    assert_rows(
        drop_duplicates(docs_df, constant_hash), [(1, "b"), (2, " a"), (3, "c")]
    )


def test_keeps_one_row_per_group_for_edge_case_rows(corpus):
    docs_df = with_conflicting_columns(corpus(EDGE_CASE_ROWS))
    assert_rows(
        find_duplicates(docs_df).drop("text_sha256"),
        [(1, 3, 4, False), (2, 3, 4, False), (3, 3, 4, True), (None, 3, 4, False)]
        + [(4, None, 3, False), (4, None, 3, False), (None, None, 3, True)]
        + [(doc_id, doc_id, 1, True) for doc_id in (4, None, -7, 2**63 - 1)],
    )
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[index] for index in (2, 5, 6, 7, 9, 10)],
    )


def test_fully_duplicated_row_is_kept_once(corpus):
    docs_df = corpus([(5, "same"), (5, "same"), (None, "same")])
    assert_rows(
        find_duplicates(docs_df).drop("text_sha256"),
        [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)],
    )
    assert_rows(drop_duplicates(docs_df), [(5, "same")])


def test_very_long_texts_are_compared_in_full(corpus):
    long_text = prose(300_000, seed=1)
    result_df = find_duplicates(
        corpus([f"{long_text} a", f"{long_text} b", f"{long_text}\na"])
    )
    assert_rows(result_df.select("doc_id", "keep_id"), [(0, 0), (1, 1), (2, 0)])


def test_hot_key_is_spread_across_partitions_and_corpus_is_shuffled_once(
    corpus, as_if_large
):
    docs_df = corpus(["same"] * 3_000 + ["other", "other ", "alone"])
    result_df = find_duplicates(docs_df)
    assert_rows(
        result_df.groupBy("keep_id", "group_size").count(),
        [(0, 3_000, 3_000), (3_001, 2, 2), (3_002, 1, 1)],
    )
    assert max_partition_fraction(result_df) < 0.4
    deduped_df = drop_duplicates(docs_df)
    assert_rows(deduped_df, [(0, "same"), (3_001, "other "), (3_002, "alone")])
    assert "ReusedExchange [row#" in get_final_plan(deduped_df)


def test_empty_corpus(corpus):
    assert (
        find_duplicates(corpus([])).collect()
        == drop_duplicates(corpus([])).collect()
        == []
    )


def test_query_runs_from_cli(spark, corpus, tmp_path):
    corpus(["a b", "ab"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["exact_copies", str(tmp_path), f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/exact_copies").select("doc_id", "kept"),
        [(0, True), (1, False)],
    )
