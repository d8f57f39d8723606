"""Study period boundaries and date helpers."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, datediff, floor, lit, month

# The last year of the old rating method runs from STUDY_START (inclusive) to OLD_METHOD_END (exclusive).
STUDY_START = date(2021, 4, 1)
OLD_METHOD_END = date(2022, 4, 1)

# Policy years are fixed 365-day periods anchored one month before the study starts, so they drift in leap years.
POLICY_YEAR_ANCHOR = date(2021, 3, 1)
POLICY_YEAR_DAYS = 365


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return ``Year`` and ``Month`` expressions for a date, for use with ``withColumns``."""
    return {"Year": F.year(date_col), "Month": month(date_col)}


def days_since_anchor(date_col: Column, anchor: date = POLICY_YEAR_ANCHOR) -> Column:
    """Return the number of days from ``anchor`` to ``date_col``."""
    return datediff(date_col, lit(anchor))


def policy_year(
    date_col: Column,
    anchor: date = POLICY_YEAR_ANCHOR,
    days_per_year: int = POLICY_YEAR_DAYS,
) -> Column:
    """Return a date's policy year: 0 for the first ``days_per_year`` days from ``anchor``, negative before it."""
    return floor(days_since_anchor(date_col, anchor) / days_per_year)


def policy_year_start(year: int) -> date:
    """Return the first day of a policy year."""
    return POLICY_YEAR_ANCHOR + timedelta(days=year * POLICY_YEAR_DAYS)


def month_number(date_col: Column) -> Column:
    """Return the calendar months since January 1970, so months can be compared and subtracted as integers."""
    return (F.year(date_col) - 1970) * 12 + month(date_col) - 1


def month_start(months_since_epoch: Column) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return add_months(lit(date(1970, 1, 1)), months_since_epoch)
