"""Portfolio-level policy counts and costs, aggregated by time period and geography."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping_id,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lead,
    least,
    lit,
    make_date,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from floodrate.functions.dates import (
    POLICY_YEAR_DAYS,
    STUDY_START,
    month_number,
    month_start,
)
from floodrate.functions.geography import (
    enclosing_areas,
    flood_zone_type,
    is_tract_code,
)
from floodrate.functions.rates import safe_mean, uses_new_method
from floodrate.operators.sampling import stratified_sample
from floodrate.plans.cohorts import has_text, all_not_null, is_single_family

LAST_STUDY_MONTH = date(2026, 3, 1)

# A sketch of 2^14 hashes counts smaller groups exactly, and larger ones with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size is exact for smaller groups, and otherwise has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2_000
COST_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_in_force_by_month(
    policies: DataFrame, start: date = STUDY_START, end: date = LAST_STUDY_MONTH
) -> DataFrame:
    """Compute in-force policies and building coverage per tract on the first of each month from ``start`` to ``end``.

    To avoid exploding every term into one row per month, each term emits a positive delta in its first month and a
    negative delta after its last. A running sum over each tract's few monthly net deltas gives the in-force totals.
    """

    def ceil_to_month(day: Column) -> Column:
        return month_number(date_sub(day, 1)) + 1

    coverage_end = least("policyTerminationDate", "cancellationDate")
    metrics = {
        "policy_count": lit(1),
        "new_method_count": uses_new_method().cast("int"),
        "building_coverage": zeroifnull("totalBuildingInsuranceCoverage"),
    }
    terms = policies.filter(
        has_text("censusTract")
        & all_not_null("policyEffectiveDate", "policyTerminationDate")
    ).select(
        "censusTract",
        greatest(
            ceil_to_month(col("policyEffectiveDate")), month_number(lit(start))
        ).alias("enters"),
        least(ceil_to_month(coverage_end), month_number(lit(end)) + 1).alias("leaves"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    deltas = terms.filter("enters < leaves").selectExpr(
        "*", "stack(2, enters, 1, leaves, -1) AS (month, sign)"
    )
    signed_sums = (F.sum(col(name) * col("sign")).alias(name) for name in metrics)
    monthly_deltas = deltas.groupBy("censusTract", "month").agg(*signed_sums)

    tract_window = Window.partitionBy("censusTract").orderBy("month")
    running_sums = {name: F.sum(name).over(tract_window) for name in metrics}
    totals = monthly_deltas.withColumns(
        {"until": lead("month").over(tract_window), **running_sums}
    )
    monthly = totals.filter("policy_count > 0").withColumn(
        "month", explode(sequence("month", col("until") - 1))
    )
    return monthly.select(
        "censusTract", month_start(col("month")).alias("month_start"), *metrics
    )


def compute_earned_by_year(
    policies: DataFrame,
    first_year: int = STUDY_START.year,
    last_year: int = LAST_STUDY_MONTH.year,
) -> DataFrame:
    """Compute earned exposure (years of coverage) and earned cost per state and calendar year.

    Cost is earned pro rata from a term's effective date to its termination date, and stops accruing on cancellation.
    """
    start = col("policyEffectiveDate")
    end = col("cover_ends")
    year = col("calendar_year")
    has_dates = all_not_null("policyEffectiveDate", "policyTerminationDate")
    eligible = policies.filter(
        has_text("propertyState") & has_dates & (col("policyCost") > 0)
    )
    terms = eligible.withColumn(
        "cover_ends", least("policyTerminationDate", "cancellationDate")
    )

    min_year = greatest(F.year(start), lit(first_year))
    max_year = least(F.year(end), lit(last_year))
    by_year = terms.filter(min_year <= max_year).withColumn(
        "calendar_year", explode(sequence(min_year, max_year))
    )
    year_start, year_end = (
        make_date(year + offset, lit(1), lit(1)) for offset in (0, 1)
    )
    exposure = by_year.withColumn(
        "days", datediff(least(end, year_end), greatest(start, year_start))
    )
    daily_cost = col("policyCost") / datediff("policyTerminationDate", start)
    exposure_years = F.sum("days") / POLICY_YEAR_DAYS
    earned_cost = F.sum(daily_cost * col("days"))
    grouped = exposure.filter("days > 0").groupBy("propertyState", "calendar_year")
    return grouped.agg(
        count("*").alias("term_count"),
        exposure_years.alias("cover_years"),
        earned_cost.alias("earned_cost"),
        (earned_cost / exposure_years).alias("cost_per_cover_year"),
    )


def compute_cost_trend(policies: DataFrame) -> DataFrame:
    """Compute mean single-family cost per state and month, with a trailing 12-month mean and year-over-year change."""
    eligible = policies.filter(
        is_single_family()
        & has_text("propertyState")
        & all_not_null("policyEffectiveDate")
        & (col("policyCost") > 0)
    )
    monthly = eligible.groupBy(
        "propertyState", month_number(col("policyEffectiveDate")).alias("month")
    ).agg(
        count("*").alias("policy_count"),
        F.sum("policyCost").alias("cost"),
        count_if(uses_new_method()).alias("new_method_count"),
    )

    def rolling_mean_cost(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("propertyState")
            .orderBy("month")
            .rangeBetween(start_offset, end_offset)
        )
        return safe_mean(F.sum("cost").over(window), F.sum("policy_count").over(window))

    mean_cost = safe_mean(col("cost"), col("policy_count"))
    return monthly.select(
        "propertyState",
        month_start(col("month")).alias("month_start"),
        "policy_count",
        mean_cost.alias("mean_cost"),
        (col("new_method_count") / col("policy_count")).alias("new_method_share"),
        rolling_mean_cost(-11, 0).alias("trailing_mean_cost"),
        (mean_cost / rolling_mean_cost(-12, -12) - 1).alias("year_change"),
    )


def estimate_distinct_policies(policies: DataFrame) -> DataFrame:
    """Count terms and estimate distinct policies by state and year, by state, by year and overall.

    A policy is identified by its tract and inception date. Sketches are built once per state and year, then merged
    for the rollups. A theta sketch keeps the smallest hashes, so duplicates and row order do not affect its estimate.
    """
    eligible = policies.filter(
        has_text("propertyState", "censusTract")
        & all_not_null("originalNBDate", "policyEffectiveDate")
    )
    sketches = eligible.groupBy(
        "propertyState", F.year("policyEffectiveDate").alias("year")
    ).agg(
        count("*").alias("terms"),
        theta_sketch_agg(
            xxhash64("censusTract", "originalNBDate"), DISTINCT_SKETCH_BITS
        ).alias("sketch"),
    )
    estimates = sketches.cube("propertyState", "year").agg(
        lit(["state_year", "state", "year", "total"])[grouping_id()].alias("level"),
        F.sum("terms").alias("term_count"),
        theta_sketch_estimate(theta_union_agg("sketch", DISTINCT_SKETCH_BITS)).alias(
            "policy_estimate"
        ),
    )
    return estimates.select(
        "level",
        coalesce("propertyState", lit("ALL")).alias("state"),
        zeroifnull("year").alias("effective_year"),
        "term_count",
        "policy_estimate",
    )


def estimate_cost_percentiles(policies: DataFrame) -> DataFrame:
    """Estimate yearly percentiles of single-family cost at the tract, county, state and national levels.

    Sketches of whole-dollar costs are built once per tract and year, then merged for the higher levels. Sketch size
    is bounded, so the national level is no more expensive than a county.
    """
    tract = col("censusTract")
    eligible = policies.filter(
        is_single_family()
        & is_tract_code(tract)
        & all_not_null("policyEffectiveDate")
        & (col("policyCost") > 0)
    )
    tract_sketches = eligible.groupBy(
        tract, F.year("policyEffectiveDate").alias("effective_year")
    ).agg(
        kll_sketch_agg_bigint(
            col("policyCost").cast("long"), QUANTILE_SKETCH_SIZE
        ).alias("sketch")
    )
    area_sketches = tract_sketches.select(
        "*", inline(enclosing_areas(tract, "tract", "county", "state", "nation"))
    )
    merged_sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    area_stats = area_sketches.groupBy("level", "area", "effective_year").agg(
        kll_sketch_get_n_bigint(merged_sketch).alias("policy_count"),
        kll_sketch_get_quantile_bigint(
            merged_sketch, lit(list(COST_PERCENTILES.values()))
        ).alias("costs"),
    )
    percentile_columns = {
        name: col("costs")[index].cast("double")
        for index, name in enumerate(COST_PERCENTILES)
    }
    return area_stats.withColumns(percentile_columns).drop("costs")


def sample_policies(policies: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted sample with at least one policy per state and flood zone, including unknowns."""
    population = policies.select(
        "id",
        coalesce("propertyState", lit("")).alias("propertyState"),
        coalesce(flood_zone_type(col("ratedFloodZone")), lit("")).alias(
            "FloodZoneType"
        ),
        "policyCost",
    )
    return stratified_sample(
        population, ["propertyState", "FloodZoneType"], "id", one_in, seed
    )
