"""Exact aggregates over the pairs of a skewed key, without materializing the pairs.

The key's later costs are stored in *cost buckets*: sorted arrays of distinct costs, with prefix sums of the term counts
and dollar amounts. An analysis supplies *split points*, the costs at which a pair changes category for a given base
cost, such as histogram bin edges. A binary search locates the split points in each bucket. The costs between two
split points form one *run*, whose count and sum are differences of the prefix sums.

For example, later costs of 90, 90, 120 and 400 give the array [90, 120, 400] with prefix counts [0, 2, 3, 4].
For a base cost of 100, the ratio cap splits the array at 300, giving a run of 3 - 0 pairs and a run of 4 - 3 pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from floodrate.operators.joins import repartitioned_join
from floodrate.plans.changes.terms import KEY

# Bucket width in dollars, which bounds the array size. Costs further apart go into separate buckets.
COST_BUCKET_DOLLARS = 8_192

# A skewed key's distinct base costs are salted across this many tasks. The number of distinct costs does not grow
# with the number of terms, so this need not scale with the data.
NUM_SALTS = 16

# Much larger than the rounding error of a split point, and much smaller than the gap between two distinct costs.
_SPLIT_TOLERANCE = 1e-4

_SEARCH_STEPS = [1 << power for power in reversed(range(31))]


def join_cost_buckets(base_costs: DataFrame, later_costs: DataFrame) -> DataFrame:
    """Join each distinct base cost to every bucket of its key's distinct ``later_costs``, using a salted join."""
    salted = base_costs.withColumn(
        "salt", pmod(F.hash(*base_costs.columns), lit(NUM_SALTS))
    )
    replicated = _build_cost_buckets(later_costs).withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return repartitioned_join(salted, replicated, [*KEY, "salt"]).drop("salt")


def split_cost_buckets(
    df: DataFrame,
    split_points: Column,
    exact_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Split buckets at ``split_points`` into one row per run, with ``later_cost``, ``pair_count`` and ``change_sum``.

    Each distinct cost within ``exact_range`` gets its own run.
    """
    bounds = [array(lit(0), size("costs")), _run_boundaries(split_points)]
    if exact_range is not None:
        min_cost = least(*exact_range) - _SPLIT_TOLERANCE
        max_cost = greatest(*exact_range) + _SPLIT_TOLERANCE
        bounds.append(
            sequence(_count_costs_below(min_cost), _count_costs_below(max_cost))
        )
    with_bounds = df.withColumn("bounds", sort_array(array_distinct(concat(*bounds))))

    run_count = size("bounds") - 1
    runs = zip_with(
        F.slice("bounds", 1, run_count), F.slice("bounds", 2, run_count), _summarize_run
    )
    return with_bounds.select("*", inline(runs)).drop(
        "base_terms", "costs", "terms_below", "dollars_below", "bounds"
    )


def _build_cost_buckets(later_costs: DataFrame) -> DataFrame:
    """Build each bucket's sorted ``costs`` and prefix sums ``terms_below`` and ``dollars_below``.

    A bucket never mixes negative and non-negative costs.
    """
    cost = col("later_cost").cast("double")
    term_count = col("later_terms")
    bucket_keys = [*KEY, "policy_year", "band"]
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("later_cost")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    entry = struct(
        cost.alias("cost"),
        F.sum(term_count).over(window).alias("terms"),
        F.sum(term_count * cost).over(window).alias("dollars"),
    )
    return (
        later_costs.withColumn("band", floor(cost / COST_BUCKET_DOLLARS))
        .withColumn("rung", entry)
        .groupBy(*bucket_keys)
        .agg(sort_array(collect_list("rung")).alias("rungs"))
        .select(
            *KEY,
            "policy_year",
            col("rungs.cost").alias("costs"),
            array_prepend("rungs.terms", 0).alias("terms_below"),
            array_prepend("rungs.dollars", 0).alias("dollars_below"),
        )
    )


def _summarize_run(low: Column, high: Column) -> Column:
    term_count = col("terms_below")[high] - col("terms_below")[low]
    cost_sum = col("dollars_below")[high] - col("dollars_below")[low]
    change = cost_sum - col("base_cost").cast("double") * term_count
    return struct(
        col("costs")[low].alias("later_cost"),
        (col("base_terms") * term_count).alias("pair_count"),
        (col("base_terms") * change).alias("change_sum"),
    )


def _run_boundaries(split_points: Column) -> Column:
    """Return the indexes in ``costs`` at which runs must end. A cost equal to a split point gets its own run."""

    def get_split_indexes(point: Column, index: Column) -> Column:
        return array(
            index,
            when(get("costs", index) <= point + _SPLIT_TOLERANCE, index + 1).otherwise(
                index
            ),
        )

    candidates = F.filter(
        split_points,
        lambda point: point.between(
            element_at("costs", 1) - 1, element_at("costs", -1) + 1
        ),
    )
    return flatten(
        zip_with(
            candidates,
            transform(
                candidates, lambda point: _count_costs_below(point - _SPLIT_TOLERANCE)
            ),
            get_split_indexes,
        )
    )


def _count_costs_below(threshold: Column) -> Column:
    """Count the bucket's costs below ``threshold`` using binary search."""
    step_count = log2(size("costs") + 0.5).cast("int") + 1

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            try_element_at("costs", index + step) < threshold, index + step
        ).otherwise(index)

    return aggregate(
        F.slice(lit(_SEARCH_STEPS), -step_count, step_count), lit(0), advance_index
    )
