"""Equal-width histograms per group, with NumPy-compatible bin edges."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from floodrate.operators.joins import hint_if_small, join_groups
from floodrate.workspace import reliable_checkpoint

DEFAULT_BINS = 100


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def histogram(
    values: DataFrame, keys: Sequence[str], value: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count the finite values of each group in ``bins`` equal-width bins between the group's minimum and maximum.

    Returns the ``keys`` (at least one), ``bin``, ``lower_edge``, ``upper_edge`` and ``count``, including empty bins.
    """
    numeric_value = col(value).cast("double")
    finite_df = values.filter(is_finite(numeric_value))
    binning = Binning(
        finite_df.groupBy(*keys).agg(
            F.min(numeric_value).alias("low"), F.max(numeric_value).alias("high")
        ),
        keys,
        bins,
    )
    return binning.count(binning.attach(finite_df), numeric_value, lit(1))


class Binning:
    """Per-group bins, built from a DataFrame of group ``keys`` and their ``low`` and ``high`` bounds.

    Equal bounds are padded by 0.5 on each side, and null bounds default to 0 and 1. Every bin includes its lower
    edge; only the last bin also includes its upper edge.
    """

    def __init__(
        self, bounds: DataFrame, keys: Sequence[str], bins: int = DEFAULT_BINS
    ):
        if bins < 1:
            raise ValueError("A histogram needs at least one bin")
        self.keys, self.bins = list(keys), bins
        self._low = col("_low")
        self._high = col("_high")
        padding = when(col("low") == col("high"), 0.5).otherwise(0.0)
        ranges = bounds.select(
            *keys,
            coalesce(col("low") - padding, lit(0.0)).alias("_low"),
            coalesce(col("high") + padding, lit(1.0)).alias("_high"),
        )
        self._spans = reliable_checkpoint(ranges)
        self._spans_to_join = hint_if_small(self._spans)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to its group's bounds, which ``edge`` and ``count`` require."""
        return join_groups(df, self._spans_to_join, self.keys)

    def edge(self, index: Column) -> Column:
        """Return the lower edge of the bin at ``index``."""
        return index * ((self._high - self._low) / self.bins) + self._low

    def count(self, with_bounds: DataFrame, value: Column, weight: Column) -> DataFrame:
        """Sum the ``weight`` of the rows whose ``value`` falls in each bin, returning every bin of every group."""
        group_cols = [*self.keys, "_low", "_high"]
        last_bin = self.bins - 1
        index = col("bin")
        scaled = try_divide(value - self._low, self._high - self._low) * self.bins
        approx_bins = with_bounds.withColumn(
            "bin", least(scaled.cast("int"), lit(last_bin))
        )
        # Rounding can put a value near an edge off by one bin, so correct the index against the reported edges.
        correction = when(value < self.edge(index), -1).when(
            (index < last_bin) & (value >= self.edge(index + 1)), 1
        )
        binned = approx_bins.select(
            *group_cols,
            (index + correction.otherwise(0)).alias("bin"),
            weight.alias("count"),
        )
        empty_bins = self._spans.select(
            *group_cols, explode(sequence(lit(0), lit(last_bin))), lit(0)
        )
        totals = (
            binned.union(empty_bins)
            .groupBy(*group_cols, "bin")
            .agg(F.sum("count").alias("count"))
        )
        upper_edge = when(index == last_bin, self._high).otherwise(self.edge(index + 1))
        edges = self.edge(index).alias("lower_edge"), upper_edge.alias("upper_edge")
        return totals.select(*self.keys, "bin", *edges, "count")
