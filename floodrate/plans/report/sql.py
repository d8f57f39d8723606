"""DuckDB SQL equivalent of the national report overview."""

from floodrate.plans.changes.sql import CHANGE_SUMMARY, RENEWAL_TERMS, RETENTION
from floodrate.plans.rates.sql import RATING_COHORT, build_rate_means_sql

_COUNT_COLUMNS = (
    "rated_policies",
    "pair_count",
    "increased_count",
    "decreased_count",
    "capped_count",
    "base_keys",
)

REPORT_OVERVIEW = f"""
WITH rates AS (
    SELECT propertyState, count(*) AS rated_policies, {build_rate_means_sql()}
    FROM ({RATING_COHORT}) WHERE propertyState <> '' GROUP BY ALL),
grid AS (
    SELECT propertyState, n::INT AS policy_year
    FROM (SELECT propertyState FROM rates UNION SELECT propertyState FROM ({RENEWAL_TERMS})), range(1, 5) AS years(n))
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in _COUNT_COLUMNS)})
FROM grid LEFT JOIN rates USING (propertyState)
    LEFT JOIN ({CHANGE_SUMMARY}) USING (propertyState, policy_year)
    LEFT JOIN (SELECT * EXCLUDE (retained_keys, unbroken_keys) FROM ({RETENTION})) USING (propertyState, policy_year)"""
