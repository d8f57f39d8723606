"""Column expressions for the four rates of a policy term, in dollars per $100 of coverage."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

# Maps each rate column to the name of its mean column in the summaries.
RATE_MEANS = {
    "basicBuildingRate": "AverageBasicBuildingRate",
    "additionalBuildingRate": "AverageAdditionalBuildingRate",
    "basicContentsRate": "AverageBasicContentsRate",
    "AdditionalContentsRate": "AverageAdditionalContentsRate",
}
RATES = tuple(RATE_MEANS)

# The rateMethod value for terms priced with the new rating method.
NEW_METHOD = "RatingEngine"


def all_rates_zero() -> Column:
    """Check whether all four rates are 0, the publisher's encoding for missing rates. False if any rate is null."""
    return functools.reduce(operator.and_, (col(rate).eqNullSafe(0) for rate in RATES))


def uses_new_method() -> Column:
    """Check whether the term was priced with the new rating method. False if the method is null."""
    return col("rateMethod").eqNullSafe(NEW_METHOD)


def safe_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is zero.

    Decimal and integer sums are exact, so a mean computed this way does not depend on row order or partitioning.
    """
    return try_divide(total.cast("double"), count)
