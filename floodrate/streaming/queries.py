"""Queries that run each streaming job to completion by replaying the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.cohorts import RATING_COLUMNS, RENEWAL_COLUMNS
from floodrate.sources.paths import join_path
from floodrate.sources.tables import read_table
from floodrate.streaming import jobs
from floodrate.streaming.arrivals import FileStreamSource, replay
from floodrate.workspace import new_scratch_path


def _prepare_replay(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> tuple[FileStreamSource, str]:
    """Stage a table's ``columns`` (default: all) for replay and return the stream source and an output folder."""
    scratch_dir = new_scratch_path(spark, f"stream-{table_name}")
    source_df = read_table(spark, data_dir, table_name).select(*columns or "*")
    return replay(source_df, join_path(scratch_dir, "arrivals")), join_path(
        scratch_dir, "output"
    )


def stream_tract_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed policy files and return the final tract rate summary."""
    return jobs.start_tract_summary_stream(
        spark, *_prepare_replay(spark, data_dir, "policies", *RATING_COLUMNS)
    ).result()


def stream_merge_policy_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed updates into the policy table and return the main columns of the final records."""
    policies = read_table(spark, data_dir, "policies")
    merged = jobs.start_policy_updates_stream(
        spark, policies, *_prepare_replay(spark, data_dir, "policy_updates")
    ).result()
    output_cols = [
        "policyEffectiveDate",
        "propertyState",
        "censusTract",
        "ratedFloodZone",
        "policyCost",
    ]
    return merged.select("id", "last_update_id", *output_cols)


def stream_cost_change_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Florida's policy terms as they arrive and return all emitted cost change pairs."""
    pairs = jobs.start_cost_changes_stream(
        spark, *_prepare_replay(spark, data_dir, "policies", "id", *RENEWAL_COLUMNS)
    ).result()
    return pairs.select(
        "base_id",
        "later_id",
        "censusTract",
        "policy_year",
        "base_cost",
        "later_cost",
        "ratio",
    )


def stream_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each release's completeness and lateness and return the final counts."""
    return jobs.start_release_counts_stream(
        spark, *_prepare_replay(spark, data_dir, "policy_updates")
    ).result()


def stream_verify_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each incoming file against the manifest checksums and return the audit log."""
    manifests = read_table(spark, data_dir, "manifests")
    return jobs.start_file_verification_stream(
        spark, manifests, *_prepare_replay(spark, data_dir, "landed_files")
    ).result()


def stream_convert_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert HTML pages incrementally and return the page status log."""
    return (
        jobs.follow_pages(spark, *_prepare_replay(spark, data_dir, "html_pages"))
        .result()
        .drop("reason")
    )
