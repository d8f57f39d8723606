"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from floodrate.plans.changes.sql import COST_CHANGE_PAIRS
from floodrate.plans.rates.sql import build_tract_summary_sql
from floodrate.plans.updates.sql import MERGED_POLICIES

TRACT_SUMMARY_WITH_COUNTS = build_tract_summary_sql("policies")

MERGED_MAIN_COLUMNS = f"""
SELECT id, last_update_id, policyEffectiveDate, propertyState, censusTract, ratedFloodZone, policyCost
FROM ({MERGED_POLICIES})"""

FLORIDA_PAIRS = f"""
SELECT base_id, later_id, censusTract, policy_year, base_cost, later_cost, ratio
FROM ({COST_CHANGE_PAIRS}) WHERE propertyState = 'FL'"""

RELEASE_COUNTS = """
SELECT released_at::DATE AS release_date, received_at::DATE AS received_date, count(*) AS update_count,
    count(*) FILTER (withdrawn) AS withdrawn_count,
    count(*) FILTER (received_at - released_at > INTERVAL 24 HOUR) AS late_count,
    coalesce(sum(policyCost), 0)::BIGINT AS total_cost
FROM (SELECT DISTINCT * FROM policy_updates) GROUP BY ALL"""
