"""Decompose building rates into census tract and flood zone fixed effects.

Fits ln(rate) = tract effect + zone effect by least squares. Policies are first aggregated to one *cell* per tract
and zone. Given the zone effects, each tract effect is a simple mean, so only the zone equations need to be solved.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    struct,
)

from floodrate.operators.joins import lookup_join
from floodrate.operators.least_squares import solve_system
from floodrate.plans.rates.summary import TRACT_ZONE_KEYS
from floodrate.workspace import reliable_checkpoint

# Up to this many zones, the normal equations are solved directly on the driver; larger systems are solved iteratively.
MAX_DIRECT_ZONES = 300

# Convergence threshold for the root mean square of the zone-level mean residuals, weighted by policy count.
TOLERANCE = 1e-11

ZONE = "FloodZoneType"


def fit_rate_effects(
    cohort: DataFrame, max_direct_zones: int = MAX_DIRECT_ZONES
) -> DataFrame:
    """Return the policy count, geometric mean rate and fitted rate for each tract and zone in the rating cohort."""
    rate = col("basicBuildingRate")
    cells = reliable_checkpoint(
        cohort.filter(rate > 0)
        .groupBy(*TRACT_ZONE_KEYS)
        .agg(count("*").alias("size"), avg(log(rate)).alias("level"))
    )
    zones = sorted(
        zone for (zone,) in cells.select(ZONE).distinct().take(max_direct_zones + 1)
    )
    with_effects = (
        _solve_directly(cells, zones)
        if len(zones) <= max_direct_zones
        else _solve_conjugate_gradient(cells)
    )
    return _demean_by_tract(with_effects, col("level") - col("effect")).select(
        *TRACT_ZONE_KEYS,
        col("size").alias("policy_count"),
        exp("level").alias("observed_rate"),
        exp(col("level") - col("deviation")).alias("fitted_rate"),
    )


def _demean_by_tract(cells: DataFrame, value: Column) -> DataFrame:
    """Add ``deviation``: the value minus its tract mean, weighted by policy count."""
    means = cells.groupBy("censusTract").agg(
        (F.sum(value * col("size")) / F.sum("size")).alias("tract_mean")
    )
    return lookup_join(cells, means, ["censusTract"]).withColumn(
        "deviation", value - col("tract_mean")
    )


def _sum_deviations_by_zone(cells: DataFrame, value_col: str) -> DataFrame:
    """Return each zone's policy count and policy-weighted ``total`` deviation from the tract means."""
    weighted_sum = F.sum(col("size") * col("deviation")).alias("total")
    return (
        _demean_by_tract(cells, col(value_col))
        .groupBy(ZONE)
        .agg(F.sum("size").alias("policies"), weighted_sum)
    )


def _solve_directly(cells: DataFrame, zones: list[str]) -> DataFrame:
    """Add each cell's zone ``effect`` by solving the normal equations. Zones are linked through shared tracts."""
    index = (array_position(lit(zones).cast("array<string>"), col(ZONE)) - 1).cast(
        "int"
    )
    gram = np.zeros((len(zones), len(zones)))
    moments = np.zeros(len(zones))
    for zone, other_zone, weight, weighted_diff in sorted(
        _zone_links(cells.withColumn("zone", index)).collect()
    ):
        gram[zone, zone] += weight
        gram[zone, other_zone] -= weight
        moments[zone] += weighted_diff
    effects, _ = solve_system(gram, moments)
    return cells.withColumn(
        "effect", get(lit(effects.tolist()).cast("array<double>"), index)
    )


def _zone_links(cells: DataFrame) -> DataFrame:
    """Return one row per ordered pair of zones that share a tract.

    A tract has one cell per zone, so ``MAX_DIRECT_ZONES`` bounds the size of its collected list.
    """
    tracts = cells.groupBy("censusTract").agg(
        collect_list(struct("zone", "size", "level")).alias("cells"),
        F.sum("size").alias("policies"),
    )
    weight = col("a.size") / col("policies") * col("b.size")
    return (
        tracts.withColumn("a", explode("cells"))
        .withColumn("b", explode("cells"))
        .filter("a.zone != b.zone")
        .groupBy("a.zone", "b.zone")
        .agg(F.sum(weight), F.sum(weight * (col("a.level") - col("b.level"))))
    )


def _solve_conjugate_gradient(cells: DataFrame) -> DataFrame:
    """Add each cell's zone ``effect`` using preconditioned conjugate gradients, with one row of state per zone."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("total")
    preconditioned = residual / col("policies")

    def collect_sum(df: DataFrame, expr: Column) -> float:
        return df.agg(F.sum(expr)).first()[0]

    initial = _sum_deviations_by_zone(cells, "level").withColumnRenamed(
        "total", "residual"
    )
    state = reliable_checkpoint(
        initial.withColumns({"effect": lit(0.0), "direction": preconditioned})
    )
    sq_norm = collect_sum(state, preconditioned * residual)
    threshold = TOLERANCE**2 * collect_sum(state, col("policies"))
    while sq_norm > threshold:
        matvec_df = _sum_deviations_by_zone(
            lookup_join(cells, state.select(ZONE, "direction"), [ZONE]), "direction"
        )
        state = reliable_checkpoint(state.join(matvec_df.drop("policies"), ZONE))
        step = sq_norm / collect_sum(state, direction * matvec)
        updates = {
            "effect": col("effect") + step * direction,
            "residual": residual - step * matvec,
        }
        state = state.withColumns(updates).drop("total")
        prev_sq_norm = sq_norm
        sq_norm = collect_sum(state, preconditioned * residual)
        state = state.withColumn(
            "direction", preconditioned + sq_norm / prev_sq_norm * direction
        )
    return lookup_join(cells, state.select(ZONE, "effect"), [ZONE])
