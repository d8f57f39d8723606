"""Row numbers and lag/lead values per key, including skewed keys that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from floodrate.operators.joins import join_groups, split_skewed_keys
from floodrate.operators.parallel import get_shuffle_partition_count
from floodrate.workspace import reliable_checkpoint

ROWS_PER_SORT = 100_000


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    crowding: DataFrame | None = None,
    rows_per_sort: int = ROWS_PER_SORT,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the ``previous`` and ``next`` row's ``value``.

    ``order_by`` must be unique within a key. Non-skewed keys use a single window. Keys with more than
    ``rows_per_sort`` rows are range-partitioned, numbered per partition and then corrected across partition boundaries.
    Skewed keys are detected from ``crowding`` if given, a cheaper table to scan with similar row counts per key.
    """
    non_skewed, skewed = split_skewed_keys(df, keys, rows_per_sort, crowding)
    numbered = _lag_lead_with_window(non_skewed, keys, order_by, value)
    return (
        numbered
        if skewed is None
        else numbered.unionByName(
            _lag_lead_by_range(reliable_checkpoint(skewed), keys, order_by, value)
        )
    )


def _lag_lead_with_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "previous": lag(value).over(window),
            "next": lead(value).over(window),
        }
    )


def _lag_lead_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same partition IDs.
    repartitioned = df.repartitionByRange(
        get_shuffle_partition_count(df.sparkSession), *keys, *order_by
    )
    checkpointed = reliable_checkpoint(
        repartitioned.withColumn("_stretch", spark_partition_id())
    )
    partition_keys = [*keys, "_stretch"]

    partition_stats = checkpointed.groupBy(*partition_keys).agg(
        count("*").alias("size"),
        min_by(value, struct(*order_by)).alias("first"),
        max_by(value, struct(*order_by)).alias("last"),
    )
    window = Window.partitionBy(*keys).orderBy("_stretch")
    boundaries = partition_stats.select(
        *partition_keys,
        (F.sum("size").over(window) - col("size")).alias("_start"),
        col("size").alias("_size"),
        lag("last").over(window).alias("_before"),
        lead("first").over(window).alias("_after"),
    )
    position = col("position")
    return join_groups(
        _lag_lead_with_window(checkpointed, partition_keys, order_by, value),
        boundaries,
        partition_keys,
    ).select(
        *df.columns,
        (col("_start") + position).alias("position"),
        when(position == 1, col("_before"))
        .otherwise(col("previous"))
        .alias("previous"),
        when(position == col("_size"), col("_after"))
        .otherwise(col("next"))
        .alias("next"),
    )
