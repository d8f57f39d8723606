"""Exact deduplication of texts that are identical after removing ASCII whitespace.

Rows are first grouped by a 128-bit hash, which avoids shuffling text. Only rows that share a hash are re-read and
grouped by their bytes, so hash collisions never produce false duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from floodrate.llm.corpus import (
    keep_one_per_group,
    row_key,
    doc_id_sort_key,
    sanitized_text,
)
from floodrate.operators.joins import join_group_summary, broadcast_if_small
from floodrate.workspace import reliable_checkpoint

WHITE_SPACE = r"[\x20\x09-\x0D]+"

ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest, the default 128-bit content hash."""
    return unhex(md5(content))


def find_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Each duplicate group keeps the row whose original text has the most code points, breaking ties by smallest id
    (nulls last). Null, empty and blank texts are treated as equal. Fully identical rows count as ordinary duplicates,
    so exactly one row per group is ``kept``. An empty corpus returns no rows.
    """
    hash_columns = content_hash(_normalized_content()).alias("hash"), sha2(
        _normalized_content(), 256
    ).alias("text_sha256")
    fingerprints = reliable_checkpoint(docs.select(row_key(), *hash_columns))
    candidate_keys = broadcast_if_small(_find_duplicate_candidates(fingerprints))
    unique_docs = fingerprints.join(candidate_keys, "row_key", "left_anti").select(
        "row_key.doc_id",
        col("row_key.doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )

    # The serial number breaks ties between identical rows. It is stable once the rows are checkpointed.
    sort_key = struct(
        _longest_first_sort_key().alias("rank"),
        monotonically_increasing_id().alias("serial"),
    )
    candidates = docs.select("doc_id", "text", row_key()).join(
        candidate_keys, "row_key", "left_semi"
    )
    candidates = reliable_checkpoint(
        candidates.select(
            "row_key.doc_id",
            sort_key.alias("order"),
            _normalized_content().alias("content"),
            *hash_columns
        )
    )
    groups = candidates.groupBy("hash", "content").agg(
        min_by("doc_id", "order").alias("keep_id"),
        count("*").alias("group_size"),
        F.min("order").alias("first"),
    )
    verified_docs = join_group_summary(
        candidates, groups, ["hash", "content"], "group_size", spread_by=["order"]
    )
    return unique_docs.union(
        verified_docs.withColumn("kept", col("order") == col("first")).select(
            unique_docs.columns
        )
    )


def drop_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as ``kept``, with all their columns."""
    candidate_keys = _find_duplicate_candidates(
        reliable_checkpoint(
            docs.select(row_key(), content_hash(_normalized_content()).alias("hash"))
        )
    )
    return keep_one_per_group(
        docs,
        candidate_keys.distinct(),
        [content_hash(_normalized_content()), _normalized_content()],
        _longest_first_sort_key(),
    )


def _normalized_content() -> Column:
    return regexp_replace(sanitized_text(), WHITE_SPACE, "").cast("binary")


def _longest_first_sort_key() -> Column:
    return struct(
        (-length(sanitized_text())).alias("shortness"), doc_id_sort_key().alias("id")
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    duplicate_hashes = fingerprints.groupBy("hash").count().filter("count > 1")
    return join_group_summary(
        fingerprints, duplicate_hashes, ["hash"], "count", spread_by=["row_key"]
    ).select("row_key")
