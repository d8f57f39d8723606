"""Means and counts over the rating cohort. Every function takes the result of ``cohorts.rating_cohort``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    try_divide,
    zeroifnull,
)

from floodrate.functions.geography import enclosing_areas, is_tract_code
from floodrate.functions.rates import RATE_MEANS, RATES, safe_mean
from floodrate.operators.joins import join_group_summary
from floodrate.plans.cohorts import SUBSIDIZED
from floodrate.workspace import reliable_checkpoint

TRACT_ZONE_KEYS = ["censusTract", "FloodZoneType"]
MONTH_KEYS = ["Year", "Month"]
SUBSIDY_KEYS = ["subsidizedRateType"]
TOTAL_COLUMNS = [
    "policy_count",
    *(f"{rate}_{stat}" for rate in RATES for stat in ("sum", "count")),
]


def aggregate_rate_totals(
    cohort: DataFrame, keys: Sequence[str] = TRACT_ZONE_KEYS, weight: str = "1"
) -> DataFrame:
    """Aggregate the ``TOTAL_COLUMNS`` per group: the row count, and each rate's sum and non-null count.

    Unlike means, totals can be added and subtracted, which rollups and incremental refreshes rely on. Each row is
    weighted by the SQL expression ``weight``.
    """
    return cohort.groupBy(*keys).agg(*_weighted_sum_exprs(weight))


def _weighted_sum_exprs(weight: str = "1") -> list[Column]:
    terms = [
        "1",
        *(term for rate in RATES for term in (rate, f"int({rate} is not null)")),
    ]
    return [
        expr(f"sum({term} * {weight}) AS {name}")
        for term, name in zip(terms, TOTAL_COLUMNS)
    ]


def mean_rate_exprs() -> list[Column]:
    """Return the four mean rate expressions over ``TOTAL_COLUMNS``. A rate without values has a null mean."""
    return [
        safe_mean(col(f"{rate}_sum"), col(f"{rate}_count")).alias(name)
        for rate, name in RATE_MEANS.items()
    ]


def summarize_totals(totals: DataFrame) -> DataFrame:
    """Return ``policy_count`` and the mean rates of each tract and zone that has policies."""
    return totals.filter(col("policy_count") > 0).select(
        *TRACT_ZONE_KEYS, "policy_count", *mean_rate_exprs()
    )


def compute_tract_means(cohort: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each rate per tract and zone. Groups without valid rates have null means."""
    return aggregate_rate_totals(cohort).select(*TRACT_ZONE_KEYS, *mean_rate_exprs())


def with_tract_means(cohort: DataFrame) -> DataFrame:
    """Join each policy's rates to the mean rates of its tract and zone."""
    policy_rates = cohort.select("id", *TRACT_ZONE_KEYS, *RATES)
    means = summarize_totals(aggregate_rate_totals(cohort))
    joined = join_group_summary(
        policy_rates, means, TRACT_ZONE_KEYS, size="policy_count", spread_by=["id"]
    )
    return joined.select(*policy_rates.columns, *RATE_MEANS.values())


def count_by_month(cohort: DataFrame) -> DataFrame:
    """Count policies per effective month, in chronological order. Months without policies are omitted."""
    return cohort.groupBy(*MONTH_KEYS).count().orderBy(*MONTH_KEYS)


def count_by_subsidy(cohort: DataFrame) -> DataFrame:
    """Count policies per subsidy type, sorted by type."""
    return cohort.groupBy(*SUBSIDY_KEYS).count().orderBy(*SUBSIDY_KEYS)


def compute_means_and_counts(
    cohort: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the results of ``compute_tract_means``, ``count_by_month`` and ``count_by_subsidy`` in a single scan."""
    groups = cohort.groupingSets(
        [TRACT_ZONE_KEYS, MONTH_KEYS + SUBSIDY_KEYS],
        *TRACT_ZONE_KEYS,
        *MONTH_KEYS,
        *SUBSIDY_KEYS,
    )
    totals = reliable_checkpoint(
        groups.agg(
            (grouping("censusTract") == 0).alias("by_tract"), *_weighted_sum_exprs()
        )
    )

    def count_by(keys: list[str]) -> DataFrame:
        return (
            totals.filter("not by_tract")
            .groupBy(*keys)
            .agg(F.sum("policy_count").alias("count"))
            .orderBy(*keys)
        )

    return (
        totals.filter("by_tract").select(*TRACT_ZONE_KEYS, *mean_rate_exprs()),
        count_by(MONTH_KEYS),
        count_by(SUBSIDY_KEYS),
    )


def summarize_tract_coverage(cohort: DataFrame) -> DataFrame:
    """Compute policy counts, insured amounts and the cost per 1,000 dollars of coverage, per tract and zone."""
    building = col("totalBuildingInsuranceCoverage")
    contents = col("totalContentsInsuranceCoverage")
    totals = cohort.groupBy(*TRACT_ZONE_KEYS).agg(
        count("*").alias("policy_count"),
        count_if(col("subsidizedRateType") == SUBSIDIZED).alias("subsidized_count"),
        count_if(building > 0).alias("building_count"),
        count_if(contents > 0).alias("contents_count"),
        F.sum(zeroifnull(building)).alias("building_coverage"),
        F.sum(zeroifnull(contents)).alias("contents_coverage"),
        F.sum(zeroifnull("policyCost")).alias("total_cost"),
    )
    total_coverage = col("building_coverage") + col("contents_coverage")
    return totals.withColumn(
        "cost_per_thousand", try_divide(col("total_cost") * 1000.0, total_coverage)
    )


def roll_up_rates_by_geography(cohort: DataFrame) -> DataFrame:
    """Compute policy-weighted mean rates per zone at county, state and national level.

    Areas are derived from the tract code, so malformed codes are excluded. The rollup starts from the tract totals,
    which have one row per tract and zone, so counting tracts needs no distinct aggregation.
    """
    tracts = aggregate_rate_totals(cohort.filter(is_tract_code(col("censusTract"))))
    tract_areas = tracts.select(
        "*", inline(enclosing_areas(col("censusTract"), "county", "state", "nation"))
    )
    area_totals = tract_areas.groupBy("level", "area", "FloodZoneType").agg(
        count("*").alias("tract_count"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    )
    return area_totals.select(
        "level",
        "area",
        "FloodZoneType",
        "policy_count",
        "tract_count",
        *mean_rate_exprs(),
    )
