"""Feature engineering for policy terms.

A *predictor* is a low-cardinality attribute, null if unknown. Terms with the same predictors are equivalent to a
model, so it can be fitted on grouped counts. *Features* are the predictors encoded as non-null numbers.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    isnull,
    least,
    lit,
    log,
    rint,
    trim,
    upper,
    when,
    zeroifnull,
)

from floodrate.functions.geography import flood_zone_type
from floodrate.plans.cohorts import SUBSIDIZED

# The simplified flood zones in official use. Any other code falls into the reference category.
MAPPED_ZONES = ("A", "A99", "AE", "AH", "AO", "AR", "B", "C", "D", "V", "VE", "X")
ZONE = "zone"

# The elevationDifference sentinel for unmeasured buildings, and the magnitude at which elevation is clipped.
NOT_MEASURED = 9999
MAX_FEET = 10

# Homes built before flood maps came into force were not built to withstand floods.
FLOOD_MAPS_IN_FORCE = date(1975, 1, 1)

# Logarithms are rounded to the nearest eighth, which groups amounts into bins about 13% wide.
STEPS_PER_LOG = 8


def rounded_log(amount: Column | str) -> Column:
    """Return the rounded natural logarithm of an amount, or null if the amount is not positive."""
    return rint(log(amount) * STEPS_PER_LOG) / STEPS_PER_LOG


def rating_predictors() -> dict[str, Column]:
    """Return the rating predictors: the zone's position in ``MAPPED_ZONES`` and whether the rate is subsidized."""
    zone = flood_zone_type(upper(trim("ratedFloodZone")))
    return {
        ZONE: array_position(lit(list(MAPPED_ZONES)), zone),
        "subsidized": col("subsidizedRateType") == SUBSIDIZED,
    }


def building_predictors() -> dict[str, Column]:
    """Return the flood exposure predictors: clipped elevation and whether the building predates the flood maps."""
    feet = col("elevationDifference")
    return {
        "elevation": when(
            feet != NOT_MEASURED, least(greatest(feet, lit(-MAX_FEET)), lit(MAX_FEET))
        ),
        "predates_maps": col("originalConstructionDate") < FLOOD_MAPS_IN_FORCE,
    }


def encode_features(predictors: Iterable[str]) -> list[Column]:
    """One-hot encode the zone. For other predictors, fill nulls with 0 and add a missing-value indicator."""
    features = []
    for name in predictors:
        if name == ZONE:
            features += [
                col(name).eqNullSafe(index + 1) for index in range(len(MAPPED_ZONES))
            ]
        else:
            features += [zeroifnull(col(name).cast("double")), isnull(name)]
    return [feature.cast("double") for feature in features]
