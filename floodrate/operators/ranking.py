"""Exact ranks and percentiles within groups that are too large to sort in one task.

Each group is split into buckets by an expression that is non-decreasing in the sort order. Cumulative bucket weights
give each bucket its rank offset. Buckets are then sorted independently, or pruned if they contain no requested rank.
"""

import functools
import operator
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, log, signum, when

from floodrate.operators.joins import broadcast_if_small, join_groups

BUCKETS_PER_UNIT = 1024

# Predicate on (start rank, exclusive end rank, group total) that selects the rank ranges to keep.
RankFilter = Callable[[Column, Column, Column], Column]


def magnitude_bucket(value: Column) -> Column:
    """Return the bucket index of a number. Buckets are about 0.001 wide between -1 and 1, and 0.1% wide beyond."""
    abs_value = F.abs(value)
    return floor(
        when(abs_value <= 1, value).otherwise(signum(value) * (1 + log(abs_value)))
        * BUCKETS_PER_UNIT
    )


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    bucket: Column | None,
    rank_filter: RankFilter | None = None,
) -> DataFrame:
    """Add ``rank``, the cumulative weight of the preceding rows in the group, and the group's ``total`` weight.

    ``order_by`` must be unique within a group. ``bucket`` may be None only if the groups are known to be small.
    If ``rank_filter`` is given, only rows whose rank range satisfies it are returned.
    """
    if bucket is None:
        ranked = _rank_with_window(df, keys, order_by, weight)
    else:
        bucketed = df.withColumn("_slice", bucket)
        with_offsets = join_groups(
            bucketed,
            _compute_bucket_offsets(bucketed, keys, weight, rank_filter),
            [*keys, "_slice"],
        )
        ranked = _rank_within_buckets(with_offsets, keys, order_by, weight)
    return (
        ranked
        if rank_filter is None
        else ranked.filter(rank_filter(col("rank"), col("rank") + weight, col("total")))
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Compute exact percentiles per group: the keys, the ``total`` non-null count and one column per fraction.

    Each row counts ``weight`` times. The input is scanned twice: once to count the buckets, and once to sort the few
    buckets that contain a percentile. Set ``few_values`` to use a single scan if groups have few distinct values.
    """

    def contains_percentile(start: Column, end: Column, total: Column) -> Column:
        positions = (
            floor(_percentile_position(fraction, total))
            for fraction in fractions.values()
        )
        return functools.reduce(
            operator.or_,
            (position.between(start - 1, end - 1) for position in positions),
        )

    if few_values:
        ranked = _rank_with_window(
            value_counts(df, keys, value_col, weight), keys, [value_col], col("count")
        )
    else:
        bucketed = df.filter(col(value_col).isNotNull()).withColumn(
            "_slice", magnitude_bucket(col(value_col))
        )
        offsets = broadcast_if_small(
            _compute_bucket_offsets(
                bucketed, keys, col(weight) if weight else lit(1), contains_percentile
            )
        )
        counts = value_counts(
            join_groups(bucketed, offsets, [*keys, "_slice"]),
            offsets.columns,
            value_col,
            weight,
        )
        ranked = _rank_within_buckets(counts, keys, [value_col], col("count"))
    percentile_cols = (
        percentile_of_ranked(col(value_col), fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return ranked.groupBy(*keys).agg(F.max("total").alias("total"), *percentile_cols)


def estimate_percentile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str,
    lower_fraction: float,
    upper_fraction: float,
) -> DataFrame:
    """Return inclusive ``low`` and ``high`` bounds around two percentiles per group, in one scan with no value sort."""
    buckets = df.groupBy(*keys, magnitude_bucket(col(value_col)).alias("_slice")).agg(
        F.sum(weight).alias("_size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )

    def overlaps_range(start: Column, end: Column, total: Column) -> Column:
        return (end >= total * lower_fraction - 1) & (
            start <= total * upper_fraction + 1
        )

    overlapping = with_ranks(
        buckets, keys, ["_slice"], col("_size"), None, overlaps_range
    )
    return overlapping.groupBy(*keys).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def compress_value_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, rank_error: float
) -> DataFrame:
    """Compress the output of ``value_counts`` to at most about 1 / ``rank_error`` values per group.

    Cumulative counts are rounded to a multiple of a stride. The total is preserved, and no cumulative count changes
    by more than ``rank_error`` times the total.
    """
    stride = f"(2 * floor(total * {rank_error}d) + 1)"

    def round_to_stride(expr: str) -> str:
        return f"if({expr} = total, total, least(total, ({expr} + {stride} div 2) div {stride} * {stride}))"

    ranked = _rank_with_window(counts, keys, [value_col], col("count"))
    reweighted = ranked.withColumn(
        "count",
        F.expr(f"{round_to_stride('rank + count')} - {round_to_stride('rank')}"),
    )
    return reweighted.filter("count > 0").select(*counts.columns)


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and non-null value, with its optionally weighted ``count``."""
    count = F.sum(weight) if weight else F.count("*")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count.alias("count"))
    )


def percentile_of_ranked(value: Column, fraction: float) -> Column:
    """Aggregate ranked ``value_counts`` to the percentile at position ``fraction * (total - 1)``.

    Interpolates linearly between adjacent values. Decimal values are interpolated without rounding.
    """
    position = _percentile_position(fraction, col("total"))
    lower = F.max(when(col("rank") <= floor(position), value))
    upper = F.max(when(col("rank") <= ceil(position), value))
    return lower + (upper - lower) * (
        _percentile_position(fraction, F.max("total")) % 1
    )


def _percentile_position(fraction: float, total: Column) -> Column:
    return lit(Decimal(str(fraction))) * (total - 1)


def _compute_bucket_offsets(
    bucketed: DataFrame,
    keys: Sequence[str],
    weight: Column,
    rank_filter: RankFilter | None,
) -> DataFrame:
    bucket_sizes = bucketed.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_size"))
    return with_ranks(
        bucket_sizes, keys, ["_slice"], col("_size"), None, rank_filter
    ).drop("_size")


def _rank_within_buckets(
    with_offsets: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    return with_offsets.withColumn(
        "rank", col("rank") + _preceding_weight([*keys, "_slice"], order_by, weight)
    ).drop("_slice")


def _rank_with_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            "rank": _preceding_weight(keys, order_by, weight),
            "total": F.sum(weight).over(window),
        }
    )


def _preceding_weight(
    keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight
