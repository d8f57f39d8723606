"""Jobs that partition the policy table by state, export it as CSV, or quarantine its invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif, year, zeroifnull

from floodrate.plans.records.quality import VALIDATED_COLUMNS, split_by_validity
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_csv, write_partitioned, write_tables
from floodrate.sources.tables import read_policies

UNKNOWN_STATE = "UNKNOWN"


def partition_policies(
    spark: SparkSession, policies_path: str, output_dir: str
) -> DataFrame:
    """Partition the policies by state and effective year, so that per-state queries benefit from partition pruning.

    Writes ``policies_by_state``, overwriting existing output. A missing state defaults to UNKNOWN and a missing date
    to year 0. Returns control totals per partition, computed from the written data.
    """
    policies = read_policies(
        spark,
        policies_path,
        ["id", "propertyState", "policyEffectiveDate", "policyCost"],
    )
    partition_cols = {
        "state": coalesce(nullif("propertyState", lit("")), lit(UNKNOWN_STATE)),
        "effective_year": zeroifnull(year("policyEffectiveDate")),
    }
    written = write_partitioned(
        policies.withColumns(partition_cols),
        join_path(output_dir, "policies_by_state"),
        *partition_cols
    )
    return written.groupBy(*partition_cols).agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("policyCost").alias("total_cost"),
    )


def export_policies(
    spark: SparkSession, policies_path: str, output_dir: str
) -> DataFrame:
    """Export the policies as standard CSV, preserving codes and free text.

    Writes ``policies_csv``, overwriting existing output, and returns it as read back with the input schema.
    """
    return write_csv(
        read_policies(spark, policies_path, required=()),
        join_path(output_dir, "policies_csv"),
    )


def quarantine_policies(
    spark: SparkSession, policies_path: str, output_dir: str
) -> DataFrame:
    """Quarantine the policy records whose keys, dates or cost would distort the analyses.

    Every record is written to either ``accepted`` (unchanged) or ``rejected`` (all columns, plus ``reasons``). Returns
    the rejected records as written.
    """
    accepted, rejected = split_by_validity(
        read_policies(spark, policies_path, VALIDATED_COLUMNS)
    )
    return write_tables(output_dir, accepted=accepted, rejected=rejected)["rejected"]
