"""Policy retention, churn and their effect on costs. Functions take the output of ``terms.renewal_terms``."""

import itertools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    element_at,
    when,
)

from floodrate.plans.changes.keys import (
    LAST_YEAR,
    aggregate_by_later_year,
    mean_cost,
    term_count,
)
from floodrate.plans.changes.terms import STATE_YEAR

# Annual increases are capped, so a policy still below its full price rises by at least this percentage each year.
STEEP_INCREASE_PERCENT = 15


def retention(terms: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Count retained and continuously retained base-year keys, with the retention rate, per state and later year."""
    base_keys = aggregate_by_later_year(terms, term_count, last_year).filter(
        "base.terms > 0"
    )
    counts = base_keys.groupBy(*STATE_YEAR).agg(
        count("*").alias("base_keys"),
        count_if(col("later.terms") > 0).alias("retained_keys"),
        count_if(
            array_min(F.slice("years.terms", 1, col("policy_year") + 1)) > 0
        ).alias("unbroken_keys"),
    )
    return counts.withColumn("retention", col("retained_keys") / col("base_keys"))


def decompose_cost_change(terms: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Decompose the change in mean key cost since the base year into three components, per state and later year.

    ``repricing`` is the change among keys present in both years. ``leaving`` and ``entering`` are the contributions
    of churned and new keys. The components sum to the total change and are null if no key was retained.
    """
    base_cost = col("base.cost")
    later_cost = col("later.cost")
    is_retained = base_cost.isNotNull() & later_cost.isNotNull()
    retained_base_mean = avg(when(is_retained, base_cost))
    retained_later_mean = avg(when(is_retained, later_cost))
    key_costs = _mean_costs_by_year(terms, last_year).filter(
        base_cost.isNotNull() | later_cost.isNotNull()
    )
    return key_costs.groupBy(*STATE_YEAR).agg(
        count_if(is_retained).alias("staying_keys"),
        count_if(later_cost.isNull()).alias("leaving_keys"),
        count_if(base_cost.isNull()).alias("entering_keys"),
        avg(base_cost).alias("base_mean"),
        avg(later_cost).alias("later_mean"),
        (retained_later_mean - retained_base_mean).alias("repricing"),
        (retained_base_mean - avg(base_cost)).alias("leaving"),
        (avg(later_cost) - retained_later_mean).alias("entering"),
    )


def count_increase_streaks(
    terms: DataFrame,
    last_year: int = LAST_YEAR,
    min_increase_percent: int = STEEP_INCREASE_PERCENT,
) -> DataFrame:
    """Count keys with consecutive annual increases of at least ``min_increase_percent``, per state and later year.

    Only keys with a cost in every year to date are tracked. ``climbers_ratio`` is the uncapped mean change since the
    base year among keys that met the threshold every year.
    """
    costs = [col("years")[year]["cost"] for year in range(last_year + 1)]
    increase_flags = [
        current * 100 >= previous * (100 + min_increase_percent)
        for previous, current in itertools.pairwise(costs)
    ]
    key_costs = _mean_costs_by_year(terms, last_year).withColumn(
        "climbing", _cumulative_all(increase_flags)
    )
    tracked_keys = key_costs.filter(
        _cumulative_all(flag.isNotNull() for flag in increase_flags)
    )
    return tracked_keys.groupBy(*STATE_YEAR).agg(
        count("*").alias("tracked_keys"),
        count_if("climbing").alias("climbing_keys"),
        avg(col("climbing").cast("int")).alias("climbing_share"),
        avg(when(col("climbing"), col("later.cost") / col("base.cost") - 1)).alias(
            "climbers_ratio"
        ),
    )


def _cumulative_all(yearly_conditions: Iterable[Column]) -> Column:
    return element_at(
        array(*itertools.accumulate(yearly_conditions, operator.and_)),
        col("policy_year"),
    )


def _mean_costs_by_year(terms: DataFrame, last_year: int) -> DataFrame:
    return aggregate_by_later_year(
        terms.filter(col("policyCost") > 0), mean_cost, last_year
    )
