"""Version history of policy records.

A record's versions are its original row, if any, followed by its updates in release order. Arrival time is ignored,
and redelivered updates are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, lit, struct

from floodrate.operators.joins import broadcast_if_small
from floodrate.operators.latest import latest_per_key
from floodrate.operators.sequences import with_lag_lead
from floodrate.schemas import POLICIES

# These columns are null for original rows, so those rows sort first.
RELEASE_ORDER = ["released_at", "update_id"]
RECORD_COLUMNS = [name for name in POLICIES if name != "id"]


def policies_to_versions(policies: DataFrame) -> DataFrame:
    """Convert the policy table to the schema returned by ``updates_to_versions``."""
    return policies.selectExpr(
        *POLICIES,
        "cast(null AS timestamp_ntz) AS released_at",
        "bigint(null) AS update_id",
        "false AS withdrawn",
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Select the policy columns, ``RELEASE_ORDER`` and ``withdrawn`` from updates with an id. Keeps duplicates."""
    released_at = col("released_at").cast("timestamp_ntz")
    return updates.filter(col("id").isNotNull()).select(
        *POLICIES, released_at, "update_id", "withdrawn"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest released version of each record, which may be a withdrawal."""
    return latest_per_key(versions, ["id"], RELEASE_ORDER)


def get_active_records(latest_versions: DataFrame) -> DataFrame:
    """Return the records whose latest version is not a withdrawal, each with its ``last_update_id``."""
    return latest_versions.filter(~col("withdrawn")).select(
        *POLICIES, col("update_id").alias("last_update_id")
    )


def version_history(policies: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every version of every record, numbered from 1, with its validity interval.

    Most records are never updated. They skip the sort, and also the shuffle if the updated ids can be broadcast.
    """
    updated_ids = _get_updated_ids(updates)
    unchanged = policies_to_versions(
        policies.join(updated_ids, "id", "left_anti")
    ).withColumn("position", lit(1))
    revised = _with_adjacent_versions(
        policies.join(updated_ids, "id", "left_semi"),
        updates,
        carried=col("released_at"),
    )
    return revised.unionByName(unchanged, allowMissingColumns=True).select(
        "id",
        col("position").cast("int").alias("version"),
        "update_id",
        col("released_at").alias("valid_from"),
        col("next").alias("valid_to"),
        "withdrawn",
        (isnull("next") & ~col("withdrawn")).alias("is_current"),
        *RECORD_COLUMNS,
    )


def count_revised_fields(policies: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the updates that filled, cleared or changed the previous version's value, per release date and column.

    Withdrawals, and updates that follow a withdrawal or create a record, have nothing to compare and are excluded.
    """
    updated_policies = policies.join(_get_updated_ids(updates), "id", "left_semi")
    versions = _with_adjacent_versions(
        updated_policies, updates, carried=struct("withdrawn", *RECORD_COLUMNS)
    )
    comparisons = ", ".join(
        f"'{name}', previous.{name} <=> {name}, isnull(previous.{name}), isnull({name})"
        for name in RECORD_COLUMNS
    )
    fields = versions.filter("not withdrawn and not previous.withdrawn").selectExpr(
        "date(released_at) AS release_date",
        f"stack({len(RECORD_COLUMNS)}, {comparisons}) AS (column_name, same, was_null, is_null)",
    )
    return (
        fields.filter("not same")
        .groupBy("release_date", "column_name")
        .agg(
            count_if("was_null").alias("filled_count"),
            count_if("is_null").alias("cleared_count"),
            count_if(expr("not (was_null or is_null)")).alias("changed_count"),
        )
    )


def _get_updated_ids(updates: DataFrame) -> DataFrame:
    return broadcast_if_small(updates.select("id").distinct())


def _with_adjacent_versions(
    policies: DataFrame, updates: DataFrame, carried: Column
) -> DataFrame:
    update_versions = updates_to_versions(updates)
    versions = policies_to_versions(policies).unionByName(update_versions.distinct())
    return with_lag_lead(
        versions, ["id"], RELEASE_ORDER, carried, crowding=update_versions
    )
