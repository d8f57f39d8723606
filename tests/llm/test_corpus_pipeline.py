"""Tests for the corpus pipeline. The documents and the PII in them are synthetic."""

import pytest

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    first, second, third = (prose(120, seed) for seed in range(3))
    texts = [
        first,
        first.replace(" ", "  "),
        second,
        f"{second} end",
        f"{third} a@b.example",
        "12 34",
        None,
    ]
    rows = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    redacted_row = (4, f"{third} [EMAIL]", "en", "web", len(third) + 8)
    expected_by_stage = [
        rows[:5],
        rows[1:5],
        [rows[1], rows[2], rows[4]],
        [rows[1], rows[2], redacted_row],
    ]
    for (name, _), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == docs_df.dtypes
        assert_rows(stage_df, expected)
    token_counts = [
        (doc_id, len(tokenizer.encode(text)) + 1)
        for doc_id, text, *_ in expected_by_stage[-1]
    ]
    assert_rows(packed_df.groupBy("doc_id").sum("length"), token_counts)


@pytest.mark.parametrize("place, rows_left", list(enumerate([7, 6, 9, 11, 11])))
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, place, rows_left):
    _, stage = corpus_pipeline.STAGES[place]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    result_df = stage(spark, docs_df, "")
    assert len(result_df.collect()) == rows_left
    assert stage is corpus_pipeline.pack_sequences or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), "").collect() == []
