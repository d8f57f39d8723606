"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row regardless of downstream operations.

    Predicate pushdown inlines a projected expression into the filter, which repeats any parsing that the expression
    does. Exploding a single-element array acts as an optimization barrier that prevents this inlining.
    """
    exploded_struct = explode(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
    return (
        input_df.withColumn("_once", exploded_struct)
        .drop(*columns)
        .select("*", "_once.*")
        .drop("_once")
    )
