"""Queries that run the update jobs on the ``policies`` and ``policy_updates`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.updates import contributions, jobs, versions
from floodrate.sources.tables import read_table, table_path
from floodrate.workspace import new_scratch_path


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "policies"), table_path(data_dir, "policy_updates")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "policies"), read_table(
        spark, data_dir, "policy_updates"
    )


def merge_policy_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the policies, merge all later releases into them, and return the stored table."""
    return jobs.merge_updates(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "merged")
    )


def policy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every published version of each record, and return the versions with their tract, zone and cost."""
    history = jobs.publish_version_history(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "history")
    )
    return history.drop(
        *set(versions.RECORD_COLUMNS) - {"censusTract", "ratedFloodZone", "policyCost"}
    )


def refresh_tract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tract rate summary, refresh it with batches of updates in arrival order, and return it."""
    return jobs.refresh_summary(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "refreshed-summary")
    )


def restate_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cost change study, apply all later releases to it, and return the restated pairs."""
    return jobs.restate_study(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "study")
    )


def revised_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed, filled and cleared values per release date and policy field."""
    return versions.count_revised_fields(*_read_inputs(spark, data_dir))


def zone_rates_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flood zone's mean rates as of each release, to check whether the study's results are final."""
    return contributions.compute_rates_by_release(*_read_inputs(spark, data_dir))
