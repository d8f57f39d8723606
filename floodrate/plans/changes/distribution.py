"""The distribution of cost changes over the pairs of a ``Pairing``."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from floodrate.functions.costs import RATIO_CAP, capped_ratio
from floodrate.operators.histogram import DEFAULT_BINS, Binning, is_finite
from floodrate.operators.joins import broadcast_if_small
from floodrate.operators.ranking import (
    estimate_percentile_bounds,
    magnitude_bucket,
    exact_percentiles,
    with_ranks,
)
from floodrate.plans.changes.pairing import (
    Pairing,
    cost_at_ratio,
    mean_change,
    mean_ratio,
    pair_count,
    run_aggregates,
)
from floodrate.plans.changes.terms import BASE_YEAR, KEY, STATE_YEAR
from floodrate.workspace import reliable_checkpoint

# Worst-case rank error of the estimates, as a fraction of a group's pairs.
RANK_ERROR = 0.008
PREVIEW_ERROR = 0.016

REPORTED_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
PREVIEW_PERCENTS = range(-100, RATIO_CAP * 100 + 1, 5)


def change_histograms(
    pairing: Pairing, states: Sequence[str] = (), bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute an exact histogram of the pairs' capped ratios for each state and later year.

    The result includes every state that has terms or is listed in ``states``, even if it has no pairs.
    """
    binning = Binning(
        _compute_ratio_bounds(pairing.counts, pairing.years, states), STATE_YEAR, bins
    )
    edges = transform(
        sequence(lit(0), lit(bins - 1)),
        lambda index: cost_at_ratio(binning.edge(index)),
    )
    runs = pairing.runs(cuts=edges, attach=binning.attach)
    return binning.count(runs, col("ratio"), col("pair_count")).withColumnRenamed(
        "count", "pair_count"
    )


def _compute_ratio_bounds(
    terms: DataFrame, years: Sequence[int], states: Sequence[str]
) -> DataFrame:
    """Return the minimum and maximum finite ratio per state and later year.

    Only cost bounds need checking: a key's extreme ratios pair an extreme later cost with an extreme base cost of
    either sign, or with zero.
    """
    candidates = (
        _compute_cost_bounds(terms, years)
        .withColumn("base_cost", explode(array_distinct("base_costs")))
        .select("propertyState", "base_cost", inline("later_years"))
    )
    ratios = [
        capped_ratio(col("base_cost"), col("later_costs")[index]) for index in (0, 1)
    ]
    finite_ratios = [when(is_finite(ratio), ratio) for ratio in ratios]
    bounds = candidates.select(
        *STATE_YEAR,
        least(*finite_ratios).alias("low"),
        greatest(*finite_ratios).alias("high"),
    )
    if states:
        state_years = [
            struct(lit(state), lit(year))
            for state, year in itertools.product(states, years)
        ]
        requested_groups = terms.sparkSession.tvf.inline(array(*state_years)).toDF(
            *STATE_YEAR
        )
        bounds = bounds.unionByName(requested_groups, allowMissingColumns=True)
    return bounds.groupBy(*STATE_YEAR).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def _compute_cost_bounds(terms: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each key's minimum and maximum ``base_costs`` per sign and ``later_costs`` per year."""
    year = col("policy_year")
    cost = col("policyCost")

    def min_max_cost(condition: Column) -> Column:
        return array(F.min(when(condition, cost)), F.max(when(condition, cost)))

    base_costs = (
        min_max_cost((year == BASE_YEAR) & sign_filter)
        for sign_filter in (cost < 0, cost == 0, cost > 0)
    )
    later_years = (
        struct(
            lit(n).alias("policy_year"), min_max_cost(year == n).alias("later_costs")
        )
        for n in years
    )
    return terms.groupBy(*KEY).agg(
        concat(*base_costs).alias("base_costs"),
        array(*later_years).alias("later_years"),
    )


def summarize_changes(pairing: Pairing) -> DataFrame:
    """Count increased, decreased and capped pairs per state and later year, with means and the exact median ratio."""
    base_cost = col("base_cost")
    later_cost = col("later_cost")
    ratio = col("ratio")
    conditions = {
        "increased_count": later_cost > base_cost,
        "decreased_count": later_cost < base_cost,
        "capped_count": ratio == RATIO_CAP,
    }
    count_aggs = (
        F.sum(when(condition, col("pair_count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    by_ratio = reliable_checkpoint(
        _build_median_runs(pairing)
        .groupBy(*STATE_YEAR, "ranked_as")
        .agg(*run_aggregates(), *count_aggs)
    )
    totals = by_ratio.groupBy(*STATE_YEAR).agg(
        pair_count(),
        *(F.sum(name).alias(name) for name in conditions),
        mean_change(),
        mean_ratio(),
    )
    medians = exact_percentiles(
        by_ratio, STATE_YEAR, "ranked_as", {"median_ratio": 0.5}, weight="pair_count"
    )
    return totals.join(medians.drop("total"), STATE_YEAR)


def _build_median_runs(pairing: Pairing) -> DataFrame:
    """Return runs split at zero cost change, with a ``ranked_as`` column that has the same median as the ratio."""
    split_points = array(cost_at_ratio(lit(0)))
    if not pairing.has_crowded_keys:
        return pairing.runs(split_points).withColumn("ranked_as", col("ratio"))

    # Bound the median with an estimate first, so only pairs within the bounds need exact ratios.
    estimate = pairing.estimated_runs(RANK_ERROR)
    low = col("low")
    high = col("high")
    bounds = estimate_percentile_bounds(
        estimate, STATE_YEAR, "ratio", "pair_count", 0.5 - RANK_ERROR, 0.5 + RANK_ERROR
    )
    bounds = broadcast_if_small(bounds)
    runs = pairing.runs(
        split_points,
        (cost_at_ratio(low), cost_at_ratio(high)),
        attach=lambda df: df.join(bounds, STATE_YEAR),
    )
    ratio = col("ratio")
    return runs.withColumn(
        "ranked_as", when(ratio < low, low).when(ratio > high, high).otherwise(ratio)
    )


def estimate_percentiles(
    pairing: Pairing, fractions: Mapping[str, float] = REPORTED_PERCENTILES
) -> DataFrame:
    """Estimate ratio percentiles within ``RANK_ERROR`` per state and later year, along with the exact pair count."""
    runs = pairing.estimated_runs(RANK_ERROR).select(*STATE_YEAR, "ratio", "pair_count")
    percentiles = exact_percentiles(
        reliable_checkpoint(runs), STATE_YEAR, "ratio", fractions, weight="pair_count"
    )
    return percentiles.withColumnRenamed("total", "pair_count")


def estimate_change_cdf(
    pairing: Pairing, percents: range = PREVIEW_PERCENTS
) -> DataFrame:
    """Estimate the share of all pairs whose change is at most each of ``percents``, within ``PREVIEW_ERROR``.

    The thresholds are fixed in advance, so a single pass is enough. The shares are null if there are no pairs.
    """
    ratio = col("ratio")
    nearest_index = rint(
        (greatest(ratio * 100, lit(percents.start)) - percents.start) / percents.step
    ).cast("int")
    percent = nearest_index * percents.step + percents.start
    upper_edge = when(ratio <= percent / 100, percent).otherwise(
        percent + percents.step
    )
    bin_counts = (
        pairing.estimated_runs(PREVIEW_ERROR)
        .groupBy(upper_edge.alias("percent"))
        .agg(pair_count())
    )

    def sum_pair_counts(array_expr: str) -> Column:
        return expr(
            f"aggregate({array_expr}, 0L, (total, step) -> total + step.pair_count)"
        )

    # There is at most one bin per threshold, so all bins fit in a single row.
    histogram = bin_counts.agg(
        collect_list(struct("percent", "pair_count")).alias("steps")
    )
    thresholds = sequence(lit(percents.start), lit(percents[-1]), lit(percents.step))
    share = try_divide(
        sum_pair_counts("filter(steps, step -> step.percent <= threshold_percent)"),
        sum_pair_counts("steps"),
    )
    return histogram.select(
        "steps", explode(thresholds).alias("threshold_percent")
    ).select("threshold_percent", share.alias("cumulative_share"))


def changes_by_base_decile(pairing: Pairing) -> DataFrame:
    """Compute mean changes per later year and decile of the pairs' base cost. Ties take the lowest decile they span."""
    base_cost = col("base_cost")
    by_cost = reliable_checkpoint(
        pairing.runs().groupBy("policy_year", "base_cost").agg(*run_aggregates())
    )
    ranked = with_ranks(
        by_cost,
        ["policy_year"],
        ["base_cost"],
        col("pair_count"),
        magnitude_bucket(base_cost),
    )
    decile = expr("int(cast(rank AS decimal(20)) * 10 div total) + 1").alias("decile")
    cost_bounds = F.min(base_cost).alias("min_base_cost"), F.max(base_cost).alias(
        "max_base_cost"
    )
    return ranked.groupBy("policy_year", decile).agg(
        pair_count(), *cost_bounds, mean_change(), mean_ratio()
    )
