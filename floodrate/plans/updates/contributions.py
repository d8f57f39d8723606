"""Each record version's contribution to the rate summaries, and the resulting changes per release."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, when

from floodrate.functions.rates import RATES
from floodrate.operators.sequences import with_lag_lead
from floodrate.plans.cohorts import (
    all_of,
    nullify_all_zero_rates,
    rating_rules,
    with_zone_type,
)
from floodrate.plans.rates.summary import (
    TOTAL_COLUMNS,
    TRACT_ZONE_KEYS,
    mean_rate_exprs,
    aggregate_rate_totals,
)
from floodrate.plans.updates.versions import (
    RELEASE_ORDER,
    policies_to_versions,
    updates_to_versions,
)


def compute_contributions(versions: DataFrame) -> DataFrame:
    """Build each version's ``contributes`` struct of tract, zone and cleaned rates; null outside the rating cohort."""
    in_cohort = all_of([~col("withdrawn"), *rating_rules().values()])
    contribution = when(in_cohort, struct(*TRACT_ZONE_KEYS, *RATES))
    return with_zone_type(nullify_all_zero_rates(versions)).select(
        "id", *RELEASE_ORDER, contribution.alias("contributes")
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert changes to delta rows: ``sign`` 1 adds ``contributes``, and ``sign`` -1 retracts ``replaces``."""
    return (
        changes.filter("not contributes <=> replaces")
        .selectExpr(
            "released_at", "stack(2, 1, contributes, -1, replaces) AS (sign, part)"
        )
        .filter("part is not null")
        .select("released_at", "sign", "part.*")
    )


def compute_rates_by_release(policies: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each zone's national ``policy_count`` and mean rates as of every release that affected them.

    The original table has a null ``release_date``. Each version is converted to signed deltas once, and running sums
    give the point-in-time totals, so nothing is recomputed per release.
    """
    update_contributions = compute_contributions(updates_to_versions(updates))
    baseline = compute_contributions(policies_to_versions(policies)).filter(
        "contributes is not null"
    )
    versions = with_lag_lead(
        baseline.union(update_contributions.distinct()),
        ["id"],
        RELEASE_ORDER,
        col("contributes"),
        crowding=update_contributions,
    )
    deltas = to_signed_deltas(versions.withColumnRenamed("previous", "replaces"))
    group_keys = ["FloodZoneType", "release_date"]
    net_deltas = aggregate_rate_totals(
        deltas.withColumn("release_date", to_date("released_at")),
        group_keys,
        weight="sign",
    )
    zone_window = Window.partitionBy("FloodZoneType").orderBy("release_date")
    totals = net_deltas.withColumns(
        {name: F.sum(name).over(zone_window) for name in TOTAL_COLUMNS}
    )
    return totals.select(*group_keys, "policy_count", *mean_rate_exprs())
