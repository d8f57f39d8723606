"""Shared helpers for corpus operators: text selection, row keys and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

from floodrate.operators.joins import broadcast_if_small


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``sanitized_text`` and ``extra_cols``, to avoid name collisions with output columns."""
    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Build a compact join key from the id and text hash. It distinguishes texts even with null or duplicate ids."""
    key_fields = col("doc_id").cast("long").alias("doc_id"), xxhash64(
        sanitized_text()
    ).alias("text_hash")
    return struct(*key_fields).alias("row_key")


def doc_id_sort_key() -> Column:
    """Return a sort key that orders rows by ``doc_id``, nulls last."""
    return struct(col("doc_id").isNull().alias("is_null"), col("doc_id"))


def keep_one_per_group(
    docs: DataFrame,
    candidates_df: DataFrame,
    group_cols: Sequence[Column],
    sort_key: Column,
) -> DataFrame:
    """Deduplicate rows matching ``candidates_df``, keeping the lowest ``sort_key`` per group and all unmatched rows.

    ``row_key`` must be unique in ``candidates_df``. ``group_cols`` and ``sort_key`` may reference its other columns,
    ``doc_id`` and ``text``. Groups can be any size, as they are partially aggregated before the shuffle. All columns of
    ``docs`` are preserved.
    """
    keyed_df = docs.select(struct("*").alias("row"), row_key())
    candidates_df = broadcast_if_small(candidates_df)
    matched_df = keyed_df.join(candidates_df, "row_key").select(
        "*", "row.doc_id", "row.text"
    )
    deduped_df = matched_df.groupBy(*group_cols).agg(
        min_by("row", sort_key).alias("row")
    )
    return (
        keyed_df.join(candidates_df, "row_key", "left_anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def find_count_threshold(counts_df: DataFrame, max_rows: int) -> int:
    """Return the smallest threshold such that at most ``max_rows`` rows have ``count >= threshold``.

    Only a histogram of the counts, limited to ``max_rows`` + 1 entries, is collected to the driver.
    """
    histogram_df = (
        counts_df.groupBy("count")
        .agg(F.count("*").alias("rows"))
        .orderBy(desc("count"))
        .limit(max_rows + 1)
    )
    cumulative_rows = 0
    for count, num_rows in histogram_df.collect():
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return count + 1
    return 1
