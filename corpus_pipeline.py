"""Five-stage pipeline from raw documents to a training sequence packing layout. Each stage's output is persisted.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the retained rows and preserve the columns of
``docs``, regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from floodrate.llm.exact_dedup import drop_duplicates
from floodrate.llm.languages import filter_by_language_score, train_identifier
from floodrate.llm.near_copies import JaccardJoin
from floodrate.llm.personal_data import redact
from floodrate.llm.queries import packing_layout
from floodrate.sources.paths import join_path
from floodrate.sources.tables import table_path
from floodrate.workspace import new_scratch_path, eager_shuffle_cleanup

# An even mix of two known languages scores just under 0.5 and should still pass the filter.
MIN_LANGUAGE_SCORE = 0.4


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages.

    Unlabelled documents are scored like any other. If no document is labelled, only texts without letters are dropped.
    """
    return filter_by_language_score(docs, train_identifier(docs), MIN_LANGUAGE_SCORE)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster at 80% Jaccard similarity of 5-word shingles. Texts with no words are kept."""
    return JaccardJoin(docs, width=5, percent=80).survivors()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and update ``n_chars``. No rows are dropped, and nulls are preserved."""
    if "n_chars" not in docs.columns:
        return redact(docs)
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    return redact(docs.withColumn("n_chars", n_chars - text_length)).withColumn(
        "n_chars", n_chars + text_length
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk to a 1,024-token sequence. A null text produces only its end token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``data_dir`` and return the final stage's output.

    Each stage is written as Parquet under its name in ``output_dir`` (default: a new shared scratch directory) and
    read back as input to the next. Output from previous runs is not overwritten.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        with eager_shuffle_cleanup(spark):
            stage(spark, docs, data_dir).write.parquet(join_path(output_dir, name))
        docs = spark.read.parquet(join_path(output_dir, name))
    return docs
