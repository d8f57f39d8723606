"""Filters for the two cohorts of single-family policy terms that all analyses are based on.

The *rating cohort* contains the terms priced by the old method in its final year and is used to compute rate levels.
The *renewal cohort* contains the terms of long-standing policies since the study began and is used to compute cost
changes. String comparisons are exact, and a null value fails any rule.
"""

import functools
import operator
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, when

from floodrate.functions.dates import (
    OLD_METHOD_END,
    STUDY_START,
    calendar_parts,
    days_since_anchor,
    policy_year,
)
from floodrate.functions.geography import flood_zone_type
from floodrate.functions.rates import NEW_METHOD, RATES, all_rates_zero

# occupancyType values for single-family homes in the old and new code lists.
SINGLE_FAMILY_CODES = (1, 11)
# The subsidizedRateType values included in the rating cohort, and the value that indicates a subsidy.
RATED_SUBSIDY_TYPES = ("N", "P")
SUBSIDIZED = "P"
DEFAULT_STATE = "FL"

_SHARED_COLUMNS = (
    "policyEffectiveDate",
    "occupancyType",
    "censusTract",
    "ratedFloodZone",
)
RATING_COLUMNS = (*_SHARED_COLUMNS, "rateMethod", "subsidizedRateType", *RATES)
RENEWAL_COLUMNS = (*_SHARED_COLUMNS, "propertyState", "originalNBDate", "policyCost")


def is_single_family() -> Column:
    """Check whether the insured building is a single-family home."""
    return col("occupancyType").isin(*SINGLE_FAMILY_CODES)


def has_text(*columns: str) -> Column:
    """Check that all given string columns are non-null and non-empty. Whitespace is not trimmed."""
    return all_of(col(column) != "" for column in columns)


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with a logical AND."""
    return functools.reduce(operator.and_, conditions)


def rating_rules(
    start: date = STUDY_START, end: date = OLD_METHOD_END
) -> dict[str, Column]:
    """Return the rating cohort's filter rules in order. The date filter is a range to allow Parquet data skipping."""
    effective_date = col("policyEffectiveDate")
    return {
        "period": (effective_date >= start) & (effective_date < end),
        "occupancy": is_single_family(),
        "method": col("rateMethod") != NEW_METHOD,
        "location": has_text("censusTract", "ratedFloodZone"),
        "subsidy": col("subsidizedRateType").isin(*RATED_SUBSIDY_TYPES),
    }


def renewal_rules(
    states: Sequence[str] | None = None, sold_before: date | None = None
) -> dict[str, Column]:
    """Return the renewal cohort's filter rules in order, for ``states`` (default: any non-empty state).

    The study's inception rule accepts policies first sold before 2021 or in January to March of *any* year. Pass
    ``sold_before`` to apply a strict cutoff date instead.
    """
    inception_date = col("originalNBDate")
    sold_early = (inception_date < date(STUDY_START.year, 1, 1)) | (
        month(inception_date) < STUDY_START.month
    )
    return {
        "period": col("policyEffectiveDate") >= STUDY_START,
        "state": (
            has_text("propertyState")
            if states is None
            else col("propertyState").isin(list(states))
        ),
        "occupancy": is_single_family(),
        "location": has_text("censusTract", "ratedFloodZone"),
        "inception": (
            sold_early if sold_before is None else inception_date < sold_before
        ),
    }


def flag_zero_rates(policies: DataFrame) -> DataFrame:
    """Add ``i_AllZeroRates``: 1 where all four rates are 0, else 0."""
    return policies.withColumn("i_AllZeroRates", all_rates_zero().cast("int"))


def nullify_all_zero_rates(
    policies: DataFrame, rates: Sequence[str] = RATES
) -> DataFrame:
    """Flag rows where all four rates are 0 and set their ``rates`` to null. Other zeros are valid and preserved."""
    has_usable_rates = col("i_AllZeroRates") == 0
    return flag_zero_rates(policies).withColumns(
        {rate: when(has_usable_rates, col(rate)) for rate in rates}
    )


def with_zone_type(policies: DataFrame) -> DataFrame:
    """Add ``FloodZoneType``, the simplified flood zone."""
    return policies.withColumn("FloodZoneType", flood_zone_type(col("ratedFloodZone")))


def rating_cohort(
    policies: DataFrame, start: date = STUDY_START, end: date = OLD_METHOD_END
) -> DataFrame:
    """Return the cleaned rating cohort, adding ``Year``, ``Month``, ``i_AllZeroRates`` and ``FloodZoneType``."""
    cohort = policies.filter(all_of(rating_rules(start, end).values()))
    return with_zone_type(
        nullify_all_zero_rates(
            cohort.withColumns(calendar_parts(col("policyEffectiveDate")))
        )
    )


def renewal_cohort(
    policies: DataFrame,
    states: Sequence[str] | None = None,
    sold_before: date | None = None,
) -> DataFrame:
    """Return the renewal cohort, adding ``Year``, ``Month`` and the days and policy years since the anchor date."""
    effective_date = col("policyEffectiveDate")
    elapsed = {
        "DaysSinceMarch2021": days_since_anchor(effective_date),
        "YearsSinceMarch2021": policy_year(effective_date),
    }
    cohort = policies.filter(all_of(renewal_rules(states, sold_before).values()))
    return cohort.withColumns(calendar_parts(effective_date) | elapsed)
