"""Record-level quality checks, rewrites and portfolio queries over the ``policies`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.cohorts import DEFAULT_STATE, rating_rules, renewal_rules
from floodrate.plans.records import jobs, linkage, portfolio, quality
from floodrate.sources.tables import read_table, table_path
from floodrate.workspace import new_scratch_path


def distinct_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate policy records that differ only in ``id``."""
    return quality.deduplicate_records(read_table(spark, data_dir, "policies"))


def policy_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct count and range of every policy column."""
    return quality.profile_columns(read_table(spark, data_dir, "policies"))


def cohort_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each filter drops from the rating cohort and from Florida's renewal cohort."""
    cohorts = {
        "rating": list(rating_rules().values()),
        "renewal": list(renewal_rules([DEFAULT_STATE]).values()),
    }
    return quality.compute_filter_funnel(
        read_table(spark, data_dir, "policies"), cohorts
    )


def zone_and_zero_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw flood zone code is normalized and how many of its policies lack usable rates."""
    return quality.audit_zones(read_table(spark, data_dir, "policies"))


def quarantine_invalid_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records separately, and return the invalid ids with their rejection reasons."""
    rejected = jobs.quarantine_policies(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "quarantine")
    )
    return rejected.select("id", "reasons")


def partition_policies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policies partitioned by state and year, and return control totals for each partition."""
    return jobs.partition_policies(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "by-state")
    )


def export_policies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the policies as standard CSV and read the export back."""
    return jobs.export_policies(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "export")
    )


def policies_in_force_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-force policies and building coverage per tract on the first day of each study month."""
    return portfolio.compute_in_force_by_month(read_table(spark, data_dir, "policies"))


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean single-family cost per state and month, with a trailing 12-month mean and year-over-year change."""
    return portfolio.compute_cost_trend(read_table(spark, data_dir, "policies"))


def approx_distinct_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct policies, as opposed to annual terms, by state and year."""
    return portfolio.estimate_distinct_policies(read_table(spark, data_dir, "policies"))


def approx_cost_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of policy cost at the tract, county, state and national levels."""
    return portfolio.estimate_cost_percentiles(read_table(spark, data_dir, "policies"))


def stratified_policy_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 2% sample of policies that covers every state and flood zone."""
    return portfolio.sample_policies(read_table(spark, data_dir, "policies"))


def link_policy_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each term to a policy history, linking records across tract changes and inception date resets."""
    return linkage.build_policy_histories(read_table(spark, data_dir, "policies"))


def tract_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a crosswalk from old to new census tracts, for comparing tract metrics across boundary changes."""
    return linkage.infer_tract_moves(read_table(spark, data_dir, "policies"))


def earned_cost_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earned exposure and cost per state and calendar year, prorated for partial years and cancellations."""
    return portfolio.compute_earned_by_year(read_table(spark, data_dir, "policies"))
