"""DuckDB SQL equivalents of the individual job steps."""

from floodrate.plans.changes.sql import (
    COST_CHANGE_PAIRS,
    RENEWAL_TERMS,
    SINCE_STUDY_START,
    SOLD_EARLY,
)
from floodrate.plans.rates.sql import (
    ALL_RATES_ZERO,
    CLEANED_RATE_EXPRS,
    IN_RATING_PERIOD,
    RATE_LIST,
    ZONE_TYPE,
    build_histogram_sql,
)

ALL_POLICIES = "SELECT * FROM policies"

COHORT_COLUMNS = f"""
SELECT id, policyEffectiveDate, occupancyType, censusTract, ratedFloodZone, rateMethod, subsidizedRateType,
    {RATE_LIST}, propertyState, originalNBDate, policyCost
FROM policies"""

DISTINCT_UPDATES = "SELECT DISTINCT * FROM policy_updates"

TERMS_IN_RATING_PERIOD = (
    f"SELECT id, policyEffectiveDate FROM policies WHERE {IN_RATING_PERIOD}"
)

TERMS_SINCE_STUDY_START = (
    f"SELECT id, policyEffectiveDate FROM policies WHERE {SINCE_STUDY_START}"
)

SINGLE_FAMILY_TERMS = (
    "SELECT id, occupancyType FROM policies WHERE occupancyType IN (1, 11)"
)

OLD_METHOD_TERMS = (
    "SELECT id, rateMethod FROM policies WHERE rateMethod <> 'RatingEngine'"
)

LOCATED_TERMS = "SELECT id, censusTract, ratedFloodZone FROM policies WHERE censusTract <> '' AND ratedFloodZone <> ''"

RATED_SUBSIDY_TERMS = (
    "SELECT id, subsidizedRateType FROM policies WHERE subsidizedRateType IN ('N', 'P')"
)

TERMS_SOLD_EARLY = f"SELECT id, originalNBDate FROM policies WHERE {SOLD_EARLY}"

FLORIDA_TERMS = "SELECT id, propertyState FROM policies WHERE propertyState = 'FL'"

CALENDAR_PARTS = """
SELECT id, policyEffectiveDate, year(policyEffectiveDate)::INT AS Year, month(policyEffectiveDate)::INT AS Month
FROM policies"""

DAYS_SINCE_ANCHOR = """
SELECT id, policyEffectiveDate, (policyEffectiveDate - DATE '2021-03-01')::INT AS DaysSinceMarch2021 FROM policies"""

POLICY_YEARS = f"""
SELECT id, policyEffectiveDate, floor(DaysSinceMarch2021 / 365)::BIGINT AS YearsSinceMarch2021
FROM ({DAYS_SINCE_ANCHOR})"""

FLAGGED_RATES = (
    f"SELECT id, {RATE_LIST}, {ALL_RATES_ZERO}::INT AS i_AllZeroRates FROM policies"
)

CLEANED_RATES = f"SELECT id, {CLEANED_RATE_EXPRS}, {ALL_RATES_ZERO}::INT AS i_AllZeroRates FROM policies"

RATES_AS_DOUBLES = "SELECT id, COLUMNS('Rate$')::DOUBLE FROM policies"

SIMPLIFIED_ZONES = (
    f"SELECT id, ratedFloodZone, {ZONE_TYPE} AS FloodZoneType FROM policies"
)

COST_HISTOGRAMS_BY_OCCUPANCY = build_histogram_sql(
    "SELECT occupancyType, policyCost::DOUBLE AS x FROM policies WHERE policyCost IS NOT NULL",
    "SELECT DISTINCT occupancyType FROM vals",
    "occupancyType",
    "count",
)

BASE_YEAR_TERMS = f"""
SELECT id, propertyState, censusTract, originalNBDate, policyCost FROM ({RENEWAL_TERMS}) WHERE policy_year = 0"""

TERM_PAIRS = f"SELECT * EXCLUDE (cost_change, ratio) FROM ({COST_CHANGE_PAIRS})"

DOLLAR_CHANGES = f"SELECT * EXCLUDE (ratio) FROM ({COST_CHANGE_PAIRS})"

UNCAPPED_RATIOS = f"""
SELECT * EXCLUDE (cost_change),
    CASE WHEN base_cost <> 0 THEN cost_change / base_cost WHEN cost_change > 0 THEN 'inf'::DOUBLE
        WHEN cost_change < 0 THEN '-inf'::DOUBLE WHEN cost_change = 0 THEN 'nan'::DOUBLE END AS uncapped_ratio
FROM ({DOLLAR_CHANGES})"""

RATIOS_BEFORE_AND_AFTER_CAP = f"""
SELECT *, if(isnan(uncapped_ratio) OR uncapped_ratio > 2, 2, uncapped_ratio) AS ratio FROM ({UNCAPPED_RATIOS})"""
