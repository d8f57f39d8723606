"""Column expressions for the cost change between a base policy term and a later one."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import when

# Relative changes are fractions, so 2 means +200%.
RATIO_CAP = 2


def cost_change(base_cost: Column, later_cost: Column) -> Column:
    """Return the uncapped cost change in dollars."""
    return later_cost - base_cost


def change_ratio(base_cost: Column, later_cost: Column) -> Column:
    """Return the change as a fraction of ``base_cost``. A zero base yields +/-Infinity or NaN, as in IEEE 754."""
    change = cost_change(base_cost, later_cost).cast("double")
    return when(base_cost == 0, change * math.inf).otherwise(change / base_cost)


def cap_ratio(ratio: Column, cap: float = RATIO_CAP) -> Column:
    """Replace NaN and values above ``cap`` with ``cap``. There is no lower bound, and nulls are preserved."""
    return when(ratio > cap, float(cap)).otherwise(ratio)


def capped_ratio(base_cost: Column, later_cost: Column) -> Column:
    """Return the study's capped relative change. A zero base yields the cap, or -Infinity for a negative change."""
    return cap_ratio(change_ratio(base_cost, later_cost))
