"""Select the policy terms used to measure cost changes.

Records have no policy number, so state, tract and inception date serve as a proxy *key*. The key is not unique: each
base-year term (policy year 0) joins to every later term with the same key, so m and n terms produce m x n pairs.
"""

import functools
import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from floodrate.functions.dates import policy_year_start
from floodrate.plans.cohorts import renewal_cohort, with_zone_type

KEY = ["propertyState", "censusTract", "originalNBDate"]
# Put the most selective column first so that it resolves nearly every comparison in a sort-merge join.
JOIN_KEY = KEY[::-1]
STATE_YEAR = ["propertyState", "policy_year"]
BASE_YEAR = 0
LATER_YEARS = (1, 2, 3, 4)


def renewal_terms(
    policies: DataFrame,
    states: Sequence[str] | None = None,
    sold_before: date | None = None,
) -> DataFrame:
    """Return the renewal cohort for ``states`` (default: all) with ``policy_year`` and ``FloodZoneType`` added."""
    cohort = renewal_cohort(policies, states, sold_before)
    return with_zone_type(cohort).withColumn(
        "policy_year", col("YearsSinceMarch2021").cast("int")
    )


def validate_years(years: Sequence[int]) -> list[int]:
    """Require one or more years, all after the base year, and return them deduplicated and sorted."""
    if not years or min(years) <= BASE_YEAR:
        raise ValueError(
            f"Give one or more policy years after the base year {BASE_YEAR}, not {list(years)}"
        )
    return sorted(set(years))


def in_years(years: Sequence[int]) -> Column:
    """Return a predicate for terms in these policy years, with date bounds to enable Parquet predicate pushdown."""
    effective_date, years = col("policyEffectiveDate"), sorted(set(years))
    starts = (policy_year_start(year) for year in years if year - 1 not in years)
    ends = (policy_year_start(year + 1) for year in years if year + 1 not in years)
    date_filters = (
        (effective_date >= start) & (effective_date < end)
        for start, end in zip(starts, ends)
    )
    return functools.reduce(operator.or_, date_filters) & col("policy_year").isin(years)


def split_base_and_later(
    terms: DataFrame, years: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Split terms into base-year terms with ``base_cost`` and terms in ``years`` with ``later_cost``."""
    return (
        terms.filter(in_years([BASE_YEAR])).withColumnsRenamed(
            {"id": "base_id", "policyCost": "base_cost"}
        ),
        terms.filter(in_years(validate_years(years))).withColumnsRenamed(
            {"id": "later_id", "policyCost": "later_cost"}
        ),
    )
