"""Outlier-robust means using iterative sigma clipping."""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    greatest,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
)

from floodrate.operators.joins import broadcast_if_small, join_groups, split_skewed_keys
from floodrate.operators.ranking import value_counts
from floodrate.workspace import reliable_checkpoint

# Groups with at most this many distinct values are collected into one row; larger ones need passes over the table.
MAX_VALUES_IN_ROW = 20_000

# Prevents floating-point error from clipping values in a group with zero variance.
TOLERANCE = 1e-9


def clipped_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Per group, repeatedly drop values over ``sigmas`` sample standard deviations from the mean, until convergence.

    Returns the keys, ``value_count``, ``kept_count``, ``passes`` (iterations that dropped at least one value) and
    ``clipped_mean``. Values are pre-aggregated to counts, so nearly every group is small regardless of its row count.
    """
    if sigmas < 1:
        raise ValueError("Fewer than one deviation could discard all values of a group")
    counts = reliable_checkpoint(
        value_counts(
            df.select(*keys, col(value_col).cast("double").alias("value")),
            keys,
            "value",
        )
    )
    small_groups, large_groups = split_skewed_keys(counts, keys, max_values_in_row)
    clipped = _clip_in_rows(small_groups, keys, sigmas)
    return (
        clipped
        if large_groups is None
        else clipped.unionByName(_clip_iteratively(large_groups, keys, sigmas))
    )


def _clip_in_rows(counts: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    @arrow_udf("kept_count bigint, passes int, clipped_mean double")
    def clip(groups: pa.Array) -> pa.Array:
        return _clip_batch(groups, sigmas)

    sorted_counts = sort_array(collect_list(struct("value", "count")))
    groups = counts.groupBy(*keys).agg(
        F.sum("count").alias("value_count"), clip(sorted_counts).alias("clipped")
    )
    return groups.select(*keys, "value_count", "clipped.*")


def _clip_batch(groups: pa.ListArray, sigmas: float) -> pa.StructArray:
    """Apply vectorized sigma clipping to all groups in a batch. Outliers are masked by setting their count to zero."""
    group_index = groups.value_parent_indices().to_numpy()
    value, count = (field.to_numpy() for field in groups.flatten().flatten())
    sum_by_group = functools.partial(np.bincount, group_index, minlength=len(groups))
    passes = np.zeros(len(groups), np.int32)
    while True:
        size = sum_by_group(count)
        mean = sum_by_group(count * value) / size
        abs_deviation = np.abs(value - mean[group_index])
        stddev = np.sqrt(
            sum_by_group(count * abs_deviation**2) / np.maximum(size - 1, 1)
        )
        is_outlier = (count > 0) & (
            abs_deviation > sigmas * stddev[group_index] + TOLERANCE
        )
        if not is_outlier.any():
            break
        passes += sum_by_group(is_outlier) > 0
        count = np.where(is_outlier, 0, count)
    return pa.StructArray.from_arrays(
        [size.astype(np.int64), passes, mean], ["kept_count", "passes", "clipped_mean"]
    )


def _clip_iteratively(
    counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    is_inlier = (
        F.abs(col("value") - col("mean")) <= sigmas * col("deviation") + TOLERANCE
    )
    pass_stats = []
    remaining, prev_row_count = counts, None
    while (row_count := remaining.count()) != prev_row_count:
        pass_stats.append(_moments(remaining, keys))
        remaining = reliable_checkpoint(
            join_groups(remaining, pass_stats[-1], keys)
            .filter(is_inlier)
            .select(*counts.columns)
        )
        prev_row_count = row_count
    all_passes = functools.reduce(DataFrame.union, pass_stats)
    return all_passes.groupBy(*keys).agg(
        F.max("size").alias("value_count"),
        F.min("size").alias("kept_count"),
        (count_distinct("size") - 1).cast("int").alias("passes"),
        min_by("mean", "size").alias("clipped_mean"),
    )


def _moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute group ``size``, ``mean`` and sample standard ``deviation``, in two passes for numerical stability."""
    value, count = col("value"), col("count")
    means = counts.groupBy(*keys).agg(
        F.sum(count).alias("size"), (F.sum(value * count) / F.sum(count)).alias("mean")
    )
    variance = F.sum(count * (value - col("mean")) ** 2) / greatest(
        col("size") - 1, lit(1)
    )
    with_means = join_groups(counts, broadcast_if_small(means), keys)
    return reliable_checkpoint(
        with_means.groupBy(*keys, "size", "mean").agg(sqrt(variance).alias("deviation"))
    )
