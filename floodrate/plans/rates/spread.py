"""Rate distributions within a tract or zone. Every function takes the result of ``cohorts.rating_cohort``.

Rates come from a rate table and are quoted in thousandths, so cardinality is low even in the largest group. All order
statistics are therefore computed from value counts, which are partially aggregated before the shuffle, rather than
from individual policies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, lit, sqrt, try_divide

from floodrate.functions.rates import RATES
from floodrate.operators.clipping import clipped_means
from floodrate.operators.histogram import DEFAULT_BINS, histogram
from floodrate.operators.joins import join_group_summary
from floodrate.operators.ranking import (
    percentile_of_ranked,
    exact_percentiles,
    value_counts,
    with_ranks,
)
from floodrate.plans.rates.summary import TRACT_ZONE_KEYS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_rates(cohort: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the non-null rates to long format: ``keys``, ``rate_name`` and ``rate``."""
    return cohort.unpivot(list(keys), list(RATES), "rate_name", "rate").filter(
        col("rate").isNotNull()
    )


def compute_rate_distribution(cohort: DataFrame) -> DataFrame:
    """Compute the count, min, max, exact quartiles and sample standard deviation of each rate per tract and zone."""
    keys = [*TRACT_ZONE_KEYS, "rate_name"]
    rate = col("rate").cast("double")
    count = col("count")
    ranked = with_ranks(
        value_counts(unpivot_rates(cohort, *TRACT_ZONE_KEYS), keys, "rate"),
        keys,
        ["rate"],
        count,
        None,
    )

    # Subtracting the group minimum keeps the sums small and makes the variance of identical values exactly zero.
    ranked = ranked.withColumn(
        "excess", rate - first(rate).over(Window.partitionBy(*keys).orderBy("rate"))
    )
    group_size = F.sum(count)
    shifted_rate = col("excess")
    sum_of_squares = (
        F.sum(count * shifted_rate * shifted_rate)
        - F.sum(count * shifted_rate) ** 2 / group_size
    )
    return ranked.groupBy(*keys).agg(
        group_size.alias("value_count"),
        F.min(rate).alias("min_rate"),
        *(
            percentile_of_ranked(rate, fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max(rate).alias("max_rate"),
        sqrt(try_divide(greatest(sum_of_squares, lit(0.0)), group_size - 1)).alias(
            "stddev_rate"
        ),
    )


def compute_zone_histograms(cohort: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute a histogram of each rate in each flood zone."""
    keys = ["FloodZoneType", "rate_name"]
    return histogram(
        unpivot_rates(cohort, "FloodZoneType"), keys, "rate", bins
    ).withColumnRenamed("count", "value_count")


def find_rate_outliers(
    cohort: DataFrame, iqr_multiplier: int = 3, min_group_size: int = 5
) -> DataFrame:
    """Find policies whose building rate is more than ``iqr_multiplier`` IQRs outside their group's quartiles.

    The bounds use decimal arithmetic, so a rate exactly on a bound is never reported.
    """
    rate = col("basicBuildingRate")
    q1 = col("q1")
    q3 = col("q3")
    rates = cohort.filter(rate.isNotNull()).select(
        "id", *TRACT_ZONE_KEYS, "basicBuildingRate"
    )
    quartiles = exact_percentiles(
        rates,
        TRACT_ZONE_KEYS,
        "basicBuildingRate",
        {"q1": 0.25, "q3": 0.75},
        few_values=True,
    )
    eligible_groups = quartiles.filter(col("total") >= min_group_size)
    joined = join_group_summary(
        rates, eligible_groups, TRACT_ZONE_KEYS, size="total", spread_by=["id"]
    )
    margin = (q3 - q1) * iqr_multiplier
    return joined.filter(~rate.between(q1 - margin, q3 + margin)).select(
        *rates.columns,
        col("total").alias("group_size"),
        q1.cast("double"),
        q3.cast("double"),
    )


def compute_sigma_clipped_means(cohort: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped mean building rate per tract and zone.

    Iteratively discards values more than ``sigmas`` standard deviations from the mean.
    """
    return clipped_means(
        cohort, TRACT_ZONE_KEYS, "basicBuildingRate", sigmas
    ).withColumnRenamed("passes", "round_count")
