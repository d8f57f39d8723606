"""Statistics over all pairs of base and later terms, scaling with the number of terms rather than pairs.

A key with m base terms and n later terms has m x n pairs, and in a large tract both m and n grow with the data.
Analyses therefore use *runs*: pre-aggregated rows that hold the count and sums of one or more pairs.

Terms are scanned once and aggregated into counts by key, year, cost and traits. A non-skewed key has a bounded number
of count rows, and joining its base and later rows yields one run per match. Skewed keys skip that join: ``ladders``
builds their runs from cost buckets instead. Both paths are exact.

Pairs with a null cost, or with a zero base cost and a negative later cost, have no ratio and are excluded.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    least,
    lit,
    signum,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from floodrate.functions.costs import RATIO_CAP
from floodrate.operators.joins import split_skewed_keys
from floodrate.operators.ranking import compress_value_counts
from floodrate.plans.changes.ladders import split_cost_buckets, join_cost_buckets
from floodrate.plans.changes.terms import (
    BASE_YEAR,
    JOIN_KEY,
    KEY,
    LATER_YEARS,
    validate_years,
)
from floodrate.workspace import reliable_checkpoint

# Skew threshold: above this many distinct terms per key, cost bucketing is cheaper than a pairwise join.
ORDINARY_KEY_TERMS = 1_000

# Target runs per task. The join of counts is sized by its output, which may be far larger than its input.
RUNS_PER_TASK = 2_000_000


class Pairing:
    """Pairs of base-year terms and terms in the later ``years``, built from the output of ``terms.renewal_terms``.

    The constructor eagerly aggregates the terms into the checkpointed ``counts``, where terms ineligible for pairing
    retain only their state. ``traits`` lists additional columns to carry over from the base term.

    Each run has the key, ``policy_year``, the traits, ``base_cost``, the ``later_cost`` and capped ``ratio`` of a
    representative pair, its ``pair_count``, and the totals ``change_sum`` and ``ratio_sum`` over its pairs.
    """

    def __init__(
        self,
        terms: DataFrame,
        years: Sequence[int] = LATER_YEARS,
        traits: Sequence[str] = (),
        ordinary_key_terms: int | None = None,
    ):
        self.years = validate_years(years)
        self.traits = list(traits)
        skew_threshold = (
            ORDINARY_KEY_TERMS if ordinary_key_terms is None else ordinary_key_terms
        )
        self.counts = reliable_checkpoint(self._counted(terms))
        self._priced = self.counts.filter(col("policyCost").isNotNull())

        is_base = col("policy_year") == BASE_YEAR
        key_size = col("size")
        base_size = col("base")
        key_stats = self._priced.groupBy(xxhash64(*KEY)).agg(
            count("*").alias("size"), count_if(is_base).alias("base")
        )
        runs_per_key = key_size + least(base_size, lit(skew_threshold)) * least(
            key_size - base_size, lit(skew_threshold)
        )
        num_skewed_keys, estimated_run_count = key_stats.agg(
            count_if(key_size > skew_threshold), zeroifnull(F.sum(runs_per_key))
        ).first()
        self._tasks = max(
            math.ceil(estimated_run_count / RUNS_PER_TASK),
            terms.sparkSession.sparkContext.defaultParallelism,
        )
        self._ordinary, self._crowded = (
            split_skewed_keys(self._priced, KEY, skew_threshold)
            if num_skewed_keys
            else (self._priced, None)
        )
        self.has_crowded_keys = num_skewed_keys > 0

    def runs(
        self,
        cuts: Column | None = None,
        unmerged_range: tuple[Column, Column] | None = None,
        attach: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return exact runs whose later costs never span the ratio cap or a boundary in the array ``cuts``.

        Later costs within ``unmerged_range`` are not merged. Boundaries may reference ``base_cost`` and any columns
        that ``attach`` adds by state and year; those columns are kept in the result.
        """
        runs = attach(self._pair_up(self._ordinary.repartition(self._tasks, *JOIN_KEY)))
        if self.has_crowded_keys:
            all_cuts = array_append(
                array() if cuts is None else cuts, cost_at_ratio(lit(RATIO_CAP))
            )
            runs = runs.unionByName(
                split_cost_buckets(
                    attach(join_cost_buckets(*self._sides(self._crowded))),
                    all_cuts,
                    unmerged_range,
                )
            )
        return _with_ratios(runs)

    def estimated_runs(self, rank_error: float) -> DataFrame:
        """Return runs with an exact total pair count and a ``ratio`` distribution accurate to within ``rank_error``.

        Each side of every key is compressed to a bounded number of representative costs before the join. Keys are
        compressed independently of each other.
        """
        signed_counts = self._priced.withColumn(
            "sign", signum("policyCost")
        ).repartition(self._tasks, *JOIN_KEY)
        compressed_counts = compress_value_counts(
            signed_counts,
            [*JOIN_KEY, *self.traits, "policy_year", "sign"],
            "policyCost",
            rank_error / 2,
        )
        return _with_ratios(self._pair_up(compressed_counts))

    def _counted(self, terms: DataFrame) -> DataFrame:
        """Count terms by key, policy year and cost. Only base terms are also grouped by their traits."""
        year = col("policy_year")
        can_pair = year.isin(BASE_YEAR, *self.years) & col("policyCost").isNotNull()
        group_columns = (
            when(can_pair, col(name)).alias(name)
            for name in (*KEY[1:], "policy_year", "policyCost")
        )
        base_traits = (
            when(can_pair & (year == BASE_YEAR), col(name)).alias(name)
            for name in self.traits
        )
        return terms.groupBy("propertyState", *group_columns, *base_traits).count()

    def _sides(self, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_base = col("policy_year") == BASE_YEAR
        base = counts.filter(is_base)
        later = counts.filter(~is_base)
        return (
            base.select(
                *KEY,
                *self.traits,
                col("policyCost").alias("base_cost"),
                col("count").alias("base_terms"),
            ),
            later.selectExpr(
                *KEY,
                "policy_year",
                "double(policyCost) AS later_cost",
                "count AS later_terms",
            ),
        )

    def _pair_up(self, counts: DataFrame) -> DataFrame:
        """Join base and later counts that are already partitioned by key, preserving that partitioning."""
        base, later = self._sides(counts)
        num_pairs = col("base_terms") * col("later_terms")
        totals = {
            "pair_count": num_pairs,
            "change_sum": num_pairs * (col("later_cost") - col("base_cost")),
        }
        return (
            base.join(later.hint("merge"), JOIN_KEY)
            .withColumns(totals)
            .drop("base_terms", "later_terms")
        )


def cost_at_ratio(ratio: Column) -> Column:
    """Return the later cost that yields ``ratio`` for the row's ``base_cost``."""
    return col("base_cost").cast("double") * (ratio + 1)


def pair_count() -> Column:
    """Return an aggregate expression for the total number of pairs across runs."""
    return F.sum("pair_count").alias("pair_count")


def mean_ratio() -> Column:
    """Return an aggregate expression for the mean capped ratio per pair across runs."""
    return (F.sum("ratio_sum") / F.sum("pair_count")).alias("mean_ratio")


def mean_change() -> Column:
    """Return an aggregate expression for the mean dollar change per pair across runs."""
    return (F.sum("change_sum") / F.sum("pair_count")).alias("mean_change")


def run_aggregates() -> list[Column]:
    """Return aggregate expressions that merge runs. The results are additive and can be re-aggregated."""
    return [
        F.sum(name).alias(name) for name in ("pair_count", "change_sum", "ratio_sum")
    ]


def _with_ratios(runs: DataFrame) -> DataFrame:
    """Add the capped ``ratio`` and ``ratio_sum``, dropping runs with a zero base cost and a negative later cost.

    Dividing by a zero base cost yields null, which ``least`` ignores, so the remaining zero-base pairs get the cap.
    """
    base_cost = col("base_cost")
    later_cost = col("later_cost")
    cap = lit(float(RATIO_CAP))
    ratios = {
        "ratio": least(try_divide(later_cost - base_cost, base_cost), cap),
        "ratio_sum": least(
            try_divide("change_sum", base_cost), cap * col("pair_count")
        ),
    }
    return runs.filter((base_cost != 0) | (later_cost >= 0)).withColumns(ratios)
