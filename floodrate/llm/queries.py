"""Run each operator on a full table in a data directory, with production settings and easily comparable output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from floodrate.llm import bpe, packing
from floodrate.llm.exact_dedup import find_duplicates
from floodrate.llm.languages import identify_languages, train_identifier
from floodrate.llm.near_copies import JaccardJoin
from floodrate.llm.neighbours import nearest_neighbours
from floodrate.llm.ngram_model import train_model
from floodrate.llm.ngram_scoring import score_documents
from floodrate.llm.personal_data import find_personal_data
from floodrate.llm.recognizers import RECOGNIZERS
from floodrate.llm.token_counts import measure_against_budget
from floodrate.llm.vocabulary import load_vocabulary
from floodrate.llm.warc_reader import read_archives
from floodrate.llm.warc_writer import ORIGINAL_PAGE_FIELD, PAGE_FIELD, write_archives
from floodrate.operators.parallel import ensure_min_partitions
from floodrate.sources.tables import table_path
from floodrate.workspace import new_scratch_path

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2
NEIGHBOURS = 5
QUERY_SPACING = 50
FOLDS = 5


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace differences."""
    return find_duplicates(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each text's email and IP addresses, card and phone numbers, and other personal data."""
    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(selected_kinds: list[str]) -> Column:
        spans = concat(*map(filter_by_kind, selected_kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        spark.read.parquet(table_path(data_dir, "documents"))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(certain_kinds), 256).alias("base_sha256"),
        format_spans(kinds).alias("spans"),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and find the truncation point for those with more than 512."""
    return measure_against_budget(
        _read_documents(spark, data_dir), load_vocabulary(), TOKEN_LIMIT
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token training sequences using best-two-fit."""
    return packing_layout(_read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read them back and return record metadata."""
    pages = _read_table(spark, data_dir, "pages", "page_id")
    return read_archives(
        write_archives(pages, new_scratch_path(spark, "archives"))
    ).select(
        col("fields")[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")[ORIGINAL_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a network trained with one of five folds held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0)
    predictions = identify_languages(docs, train_identifier(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding."""
    vectors = _read_table(spark, data_dir, "embeddings", "vec_id")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using a trigram model trained with one of five folds held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(1)
    model = train_model(
        docs.filter(~is_held_out), new_scratch_path(spark, "ngram-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates with at least 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        _read_documents(spark, data_dir), width=4, percent=85
    ).components()


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    return bpe.encode(
        _read_documents(spark, data_dir), load_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset. Token ids are replaced with a checksum to avoid shuffling them."""
    pieces = packing.split_into_pieces(
        docs, load_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_table(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    return ensure_min_partitions(spark.read.parquet(table_path(data_dir, name)), key)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents", "doc_id")


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)
