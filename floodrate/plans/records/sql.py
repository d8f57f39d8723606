"""DuckDB SQL equivalents of the record-level checks and portfolio queries, written for clarity rather than speed."""

from pyspark.sql.types import StringType

from floodrate.plans.rates.sql import (
    ALL_RATES_ZERO,
    IN_RATING_PERIOD,
    RATE_LIST,
    ZONE_TYPE,
)
from floodrate.schemas import POLICIES

_TEXT_COLUMNS = [
    name for name, data_type in POLICIES.items() if data_type == StringType()
]

DISTINCT_RECORDS = "SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copy_count FROM policies GROUP BY ALL"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count, count(DISTINCT {name}) AS distinct_count,
        min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
    FROM policies""" for name in POLICIES)

FILTER_FUNNEL = f"""
WITH outcomes AS (
    SELECT 'rating' AS cohort, [{IN_RATING_PERIOD}, occupancyType IN (1, 11), rateMethod <> 'RatingEngine',
        censusTract <> '' AND ratedFloodZone <> '', subsidizedRateType IN ('N', 'P')] AS tests
    FROM policies
    UNION ALL
    SELECT 'renewal', [policyEffectiveDate >= DATE '2021-04-01', propertyState = 'FL', occupancyType IN (1, 11),
        censusTract <> '' AND ratedFloodZone <> '', year(originalNBDate) < 2021 OR month(originalNBDate) <= 3]
    FROM policies),
judged AS (
    SELECT cohort, [coalesce(test, false) FOR test IN tests] AS passed,
        coalesce(list_position(passed, false), 6) AS first_failure
    FROM outcomes)
SELECT cohort, step::INT AS step, count(*) FILTER (first_failure > step) AS remaining,
    count(*) FILTER (first_failure = step) AS dropped, count(*) FILTER (NOT passed[step]) AS failing_alone
FROM (FROM (VALUES ('rating'), ('renewal')) AS cohorts(cohort), range(1, 6) AS steps(step))
    LEFT JOIN judged USING (cohort)
GROUP BY ALL"""

ZONE_AUDIT = f"""
SELECT coalesce(ratedFloodZone, '') AS ratedFloodZone, coalesce(rateMethod = 'RatingEngine', false) AS new_method,
    coalesce({ZONE_TYPE}, '') AS FloodZoneType, count(*) AS policy_count,
    count(*) FILTER ({ALL_RATES_ZERO}) AS all_zero_count,
    count(*) FILTER (list_count([{RATE_LIST}]) = 0) AS all_null_count,
    count(*) FILTER (list_count([{RATE_LIST}]) IN (1, 2, 3)) AS partly_null_count
FROM policies GROUP BY 1, 2, 3"""

INVALID_RECORDS = """
SELECT id, list_filter([
    CASE WHEN censusTract IS NULL OR NOT regexp_full_match(censusTract, '[0-9]{11}') THEN 'bad_tract' END,
    CASE WHEN coalesce(ratedFloodZone, '') = '' THEN 'no_zone' END,
    CASE WHEN policyEffectiveDate IS NULL OR originalNBDate IS NULL THEN 'no_date' END,
    CASE WHEN policyTerminationDate <= policyEffectiveDate THEN 'bad_term' END,
    CASE WHEN originalNBDate > policyEffectiveDate THEN 'late_inception' END,
    CASE WHEN coalesce(policyCost, 0) <= 0 THEN 'bad_cost' END], lambda reason: reason IS NOT NULL) AS reasons
FROM policies WHERE len(reasons) > 0"""

TOTALS_BY_STATE_AND_YEAR = """
SELECT coalesce(nullif(propertyState, ''), 'UNKNOWN') AS state,
    coalesce(year(policyEffectiveDate), 0)::INT AS effective_year,
    count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, sum(policyCost)::BIGINT AS total_cost
FROM policies GROUP BY ALL"""

CSV_ROUND_TRIP_POLICIES = "SELECT * REPLACE ({}) FROM policies".format(
    ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)
)

IN_FORCE_BY_MONTH = """
SELECT censusTract, day::DATE AS month_start, count(*) AS policy_count,
    count(*) FILTER (rateMethod = 'RatingEngine') AS new_method_count,
    coalesce(sum(totalBuildingInsuranceCoverage), 0)::BIGINT AS building_coverage
FROM policies, generate_series(DATE '2021-04-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS days(day)
WHERE censusTract <> '' AND policyEffectiveDate <= day AND day < policyTerminationDate
    AND (cancellationDate IS NULL OR cancellationDate > day)
GROUP BY ALL"""

COST_TREND = """
WITH priced AS (
    SELECT *, date_trunc('month', policyEffectiveDate)::DATE AS month_start FROM policies
    WHERE occupancyType IN (1, 11) AND propertyState <> '' AND policyEffectiveDate IS NOT NULL AND policyCost > 0),
months AS (
    SELECT propertyState, month_start, count(*) AS policy_count, avg(policyCost) AS mean_cost,
        count(*) FILTER (rateMethod = 'RatingEngine') / count(*) AS new_method_share
    FROM priced GROUP BY ALL)
SELECT *,
    (SELECT avg(policyCost) FROM priced p WHERE p.propertyState = m.propertyState
        AND p.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start) AS trailing_mean_cost,
    mean_cost / (SELECT e.mean_cost FROM months e WHERE e.propertyState = m.propertyState
        AND e.month_start = m.month_start - INTERVAL 12 MONTH) - 1 AS year_change
FROM months m"""

POLICY_HISTORIES = """
WITH RECURSIVE one_way AS (
    SELECT a.id AS a, b.id AS b
    FROM policies a JOIN policies b USING (censusTract, originalNBDate, originalConstructionDate)
    WHERE censusTract <> ''
    UNION
    SELECT a.id, b.id
    FROM policies a JOIN policies b USING (reportedZipCode, originalConstructionDate, totalBuildingInsuranceCoverage)
    WHERE reportedZipCode <> '' AND a.policyTerminationDate = b.policyEffectiveDate),
links AS (SELECT a, b FROM one_way UNION SELECT b, a FROM one_way),
reached AS (SELECT id, id AS other FROM policies UNION SELECT id, b FROM reached JOIN links ON a = other)
SELECT reached.id, min(other) AS history_id, count(*) AS term_count, min(policyEffectiveDate) AS first_effective
FROM reached JOIN policies ON policies.id = other GROUP BY ALL"""

TRACT_MOVES = """
WITH known AS (SELECT * FROM policies WHERE regexp_full_match(censusTract, '[0-9]{11}') AND reportedZipCode <> ''),
renewals AS (
    SELECT b.policyEffectiveDate AS day, min(a.censusTract) AS from_tract, min(b.censusTract) AS to_tract
    FROM known a JOIN known b USING (reportedZipCode, originalNBDate, originalConstructionDate)
    WHERE a.policyTerminationDate = b.policyEffectiveDate
    GROUP BY reportedZipCode, originalNBDate, originalConstructionDate, day
    HAVING count(DISTINCT (a.censusTract, b.censusTract)) = 1)
SELECT from_tract, to_tract, count(*) AS move_count, min(day) AS first_move, max(day) AS last_move,
    count(*) / sum(count(*)) OVER (PARTITION BY from_tract) AS share
FROM renewals WHERE from_tract <> to_tract GROUP BY from_tract, to_tract"""

EARNED_BY_YEAR = """
WITH days AS (
    SELECT id, propertyState, policyCost / (policyTerminationDate - policyEffectiveDate) AS daily_cost,
        unnest(range(policyEffectiveDate, least(policyTerminationDate, cancellationDate), INTERVAL 1 DAY)) AS day
    FROM policies WHERE propertyState <> '' AND policyCost > 0 AND policyEffectiveDate < policyTerminationDate)
SELECT propertyState, year(day)::INT AS calendar_year, count(DISTINCT id) AS term_count, count(*) / 365 AS cover_years,
    fsum(daily_cost) AS earned_cost, earned_cost / cover_years AS cost_per_cover_year
FROM days WHERE year(day) BETWEEN 2021 AND 2026 GROUP BY 1, 2"""
