"""Rate analysis queries over the ``policies`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.cohorts import rating_cohort
from floodrate.plans.rates import jobs, spread, summary
from floodrate.sources.tables import read_table, table_path
from floodrate.workspace import new_scratch_path


def tract_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean building and contents rates per census tract and flood zone, and return them as written."""
    return jobs.publish_tract_summary(
        spark,
        table_path(data_dir, "policies"),
        new_scratch_path(spark, "tract-summary"),
    )


def clean_rating_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned single-family policy terms priced under the legacy rating method in its final year."""
    return rating_cohort(read_table(spark, data_dir, "policies"))


def monthly_policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating cohort's policies per effective month, to detect gaps in the data."""
    return summary.count_by_month(clean_rating_cohort(spark, data_dir))


def subsidy_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating cohort's policies per subsidy type."""
    return summary.count_by_subsidy(clean_rating_cohort(spark, data_dir))


def attach_tract_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each policy to the mean rates of its tract and flood zone, for comparison with nearby policies."""
    return summary.with_tract_means(clean_rating_cohort(spark, data_dir))


def tract_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy counts, insured amounts and cost per 1,000 dollars of coverage for each tract and flood zone."""
    return summary.summarize_tract_coverage(clean_rating_cohort(spark, data_dir))


def rate_rollup_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean rates per flood zone at county, state and national level in one table."""
    return summary.roll_up_rates_by_geography(clean_rating_cohort(spark, data_dir))


def tract_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution statistics for each rate per tract and flood zone."""
    return spread.compute_rate_distribution(clean_rating_cohort(spark, data_dir))


def rate_histograms_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnostic histograms of the four cleaned rates in each flood zone."""
    return spread.compute_zone_histograms(clean_rating_cohort(spark, data_dir))


def tract_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: policies whose building rate is an outlier within their tract and zone."""
    return spread.find_rate_outliers(clean_rating_cohort(spark, data_dir))


def clipped_tract_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sigma-clipped mean building rates per tract and zone, which are robust to data entry errors."""
    return spread.compute_sigma_clipped_means(clean_rating_cohort(spark, data_dir))
