"""Tests for language identification. The two toy languages are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from floodrate.llm import queries
from floodrate.llm.byte_network import ByteNetwork, extract_windows, fit_network
from floodrate.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_identifier,
)
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, read_columns, with_conflicting_columns

# Both languages have the same letter frequencies, so only filters wider than one byte can distinguish them.
SYLLABLES = {"open": ["ka", "mi", "to", "su"], "closed": ["ak", "im", "ot", "us"]}


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(language, 40, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "null"), ("123 !", "digits"), ("no label", None), *[rows[0]] * 3]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled, steps=100)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_columns(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs_df = spark.range(40).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    docs_df = docs_df.withColumn("lang", when(is_held_out, "hidden").otherwise("seen"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    data = rng.integers(97, 123, 400, np.uint8)
    offsets = np.arange(0, 401, 100)
    labels = np.array([0, 1, 2, 0])
    network = ByteNetwork(
        *(
            weights.astype(float)
            for weights in fit_network(data, offsets, labels, steps=1, seed=0)
        )
    )
    windows = extract_windows(data, offsets[:-1], offsets[1:])

    def loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -perturbed.log_probabilities(windows)[
            np.arange(len(labels)), labels
        ].mean()

    for name, gradient in zip(network._fields, network.gradients(windows, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_prediction_uses_full_text_not_just_prefix(corpus, identifier):
    long_text = generate_text("open", 2_000, 102) + generate_text(
        "closed", 200_000, 103
    )
    texts = [
        generate_text("open", 5, 100).upper(),
        generate_text("closed", 5, 101),
        long_text,
    ]
    predictions_df = identify_languages(corpus(texts), identifier)
    assert_rows(predictions_df.drop("score"), enumerate(["open", "closed", "closed"]))


def test_training_is_bounded_balanced_and_independent_of_partitioning(
    spark, labelled, identifier
):
    assert identifier.languages == ("closed", "open")
    retrained = train_identifier(labelled.repartition(5), steps=100)
    assert all(map(np.array_equal, retrained.network, identifier.network))
    imbalanced_df = spark.range(3_003).selectExpr(
        "concat('text ', id) AS text", "if(id < 3, 'rare', 'usual') AS lang"
    )
    assert train_identifier(imbalanced_df, max_rows=20, steps=1).languages == (
        "rare",
        "usual",
    )


def test_edge_case_rows(corpus, identifier):
    docs_df = with_conflicting_columns(corpus([*EDGE_CASE_ROWS, (20, "12 + 34 😀")]))
    predictions_df = identify_languages(docs_df, identifier)
    assert predictions_df.count() == docs_df.count()
    assert_rows(
        predictions_df.filter("lang_pred = 'und'"),
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, None, 20)],
    )
    filtered_df = filter_by_language_score(docs_df, identifier, min_score=0)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()],
    )
    assert filter_by_language_score(docs_df, identifier, min_score=1.1).collect() == []


def test_empty_training_set_and_empty_corpus(corpus, labelled, identifier):
    untrained = train_identifier(labelled.limit(0))
    assert_rows(identify_languages(corpus(["words"]), untrained), [(0, "und", 0.0)])
    assert_rows(
        filter_by_language_score(corpus(["words", "123"]), untrained, 0.5),
        [(0, "words")],
    )
    assert identify_languages(corpus([]), identifier).collect() == []
