"""Confidence intervals and regression for cost changes. Functions take the output of ``terms.renewal_terms``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    percentile,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from floodrate.operators.least_squares import fit_least_squares
from floodrate.operators.sampling import poisson_draw, uniform_draw
from floodrate.plans.changes.pairing import Pairing, pair_count, run_aggregates
from floodrate.plans.changes.terms import JOIN_KEY, LATER_YEARS
from floodrate.plans.cohorts import SUBSIDIZED

RESAMPLES = 1_000


def bootstrap_mean_ratio_intervals(
    terms: DataFrame,
    years: Sequence[int] = LATER_YEARS,
    confidence: float = 0.95,
    num_resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean ratio per later year, with a bootstrap confidence interval clustered by join key.

    Uses a Poisson bootstrap: each resample weights every key's totals by a Poisson(1) draw.
    """
    key_totals = (
        Pairing(terms, years)
        .runs()
        .groupBy(*JOIN_KEY, "policy_year")
        .agg(*run_aggregates())
    )

    # Resample 0 gives every key a weight of 1, which reproduces the original data.
    is_original = col("resample") == 0
    weight = when(is_original, 1).otherwise(poisson_draw(col("draw")))
    weighted_sums = (
        F.sum(col(name) * col("times")).alias(name)
        for name in ("pair_count", "ratio_sum")
    )
    resampled = (
        key_totals.withColumn("key", xxhash64(*JOIN_KEY))
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("draw", uniform_draw(seed, "key", "resample"))
        .withColumn("times", weight)
        .groupBy("policy_year", "resample")
        .agg(*weighted_sums)
    )
    mean = try_divide("ratio_sum", "pair_count")
    return resampled.groupBy("policy_year").agg(
        F.max(when(is_original, col("pair_count"))).alias("pair_count"),
        F.max(when(is_original, mean)).alias("mean_ratio"),
        percentile(when(~is_original, mean), (1 - confidence) / 2).alias("lower_bound"),
        percentile(when(~is_original, mean), (1 + confidence) / 2).alias("upper_bound"),
    )


def fit_change_regression(
    terms: DataFrame, years: Sequence[int] = LATER_YEARS
) -> DataFrame:
    """Fit a least-squares regression of the pairs' ratio on base term features for each later year.

    Returns one row per year and coefficient. ``base_cost`` is in thousands of dollars. All coefficients of a year are
    null if its fit has no unique solution.
    """
    flags = {
        "high_risk": col("ratedFloodZone").substr(1, 1).isin("A", "V"),
        "subsidized": col("subsidizedRateType").eqNullSafe(SUBSIDIZED),
        "primary": col("primaryResidenceIndicator").eqNullSafe(True),
    }
    # Fit on whole dollars to keep the sums exact, then rescale the base cost coefficient.
    feature_scales = {"intercept": 1, "base_cost": 1_000} | dict.fromkeys(flags, 1)
    runs = (
        Pairing(terms.withColumns(flags), years, list(flags))
        .runs()
        .withColumn("intercept", lit(1))
    )
    fit = fit_least_squares(
        [col(name).cast("double") for name in feature_scales],
        col("pair_count"),
        col("ratio_sum"),
    )
    fits = runs.groupBy("policy_year").agg(pair_count(), fit.alias("fit"))

    exploded = fits.select(
        "*", posexplode(lit(list(feature_scales))).alias("index", "term")
    )
    coefficient = (
        col("fit")[col("index")] * lit(list(feature_scales.values()))[col("index")]
    )
    has_unique_solution = forall("fit", lambda value: value.isNotNull())
    return exploded.select(
        "policy_year",
        "term",
        "pair_count",
        when(has_unique_solution, coefficient).alias("coefficient"),
    )
