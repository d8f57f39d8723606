"""DuckDB SQL equivalents of the cost change analyses. These materialize every pair, which the Spark code avoids."""

from floodrate.plans.rates.sql import TRACT_MEANS, ZONE_TYPE, build_histogram_sql
from floodrate.plans.records.sql import TRACT_MOVES

_KEY = "propertyState, censusTract, originalNBDate"
_POLICY_YEAR = "floor((policyEffectiveDate - DATE '2021-03-01') / 365)"

SINCE_STUDY_START = """(year(policyEffectiveDate) > 2021
    OR (year(policyEffectiveDate) = 2021 AND month(policyEffectiveDate) >= 4))"""
SOLD_EARLY = "(year(originalNBDate) < 2021 OR month(originalNBDate) <= 3)"

_COHORT_FILTER = f"""{SINCE_STUDY_START} AND {SOLD_EARLY} AND occupancyType IN (1, 11)
    AND propertyState <> '' AND censusTract <> '' AND ratedFloodZone <> ''"""

RENEWAL_TERMS = f"""
SELECT *, {_POLICY_YEAR}::INT AS policy_year, {ZONE_TYPE} AS FloodZoneType FROM policies WHERE {_COHORT_FILTER}"""

_PAIRS = f"""
SELECT b.id AS base_id, l.id AS later_id, {_KEY}, l.policy_year, b.policyCost AS base_cost,
    l.policyCost AS later_cost, later_cost - base_cost AS cost_change,
    CASE WHEN cost_change IS NULL THEN NULL WHEN base_cost <> 0 THEN least(cost_change / base_cost, 2)
        WHEN later_cost < 0 THEN '-inf'::DOUBLE ELSE 2 END AS ratio,
    b.FloodZoneType, b.latitude, b.longitude
FROM ({RENEWAL_TERMS}) b JOIN ({RENEWAL_TERMS}) l USING ({_KEY})
WHERE b.policy_year = 0 AND l.policy_year BETWEEN 1 AND 4"""

FINITE_PAIRS = f"SELECT * FROM ({_PAIRS}) WHERE isfinite(ratio)"

COST_CHANGE_PAIRS = (
    f"SELECT * EXCLUDE (FloodZoneType, latitude, longitude) FROM ({_PAIRS})"
)

REDRAWN_PAIRS = f"""
WITH terms AS ({RENEWAL_TERMS}), pairs AS ({_PAIRS}), moves AS ({TRACT_MOVES})
SELECT b.id AS base_id, l.id AS later_id, propertyState, from_tract, to_tract, l.policy_year,
    b.policyCost AS base_cost, l.policyCost AS later_cost,
    CASE WHEN later_cost - base_cost IS NULL THEN NULL
        WHEN base_cost <> 0 THEN least((later_cost - base_cost) / base_cost, 2)
        WHEN later_cost < 0 THEN '-inf'::DOUBLE ELSE 2 END AS ratio
FROM terms b JOIN terms l USING (propertyState, originalNBDate)
    JOIN moves ON from_tract = b.censusTract AND to_tract = l.censusTract
WHERE b.policy_year = 0 AND l.policy_year BETWEEN 1 AND 4 AND l.id NOT IN (SELECT later_id FROM pairs)
    AND NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.base_id = b.id AND pairs.policy_year = l.policy_year)"""

FLORIDA_RENEWAL_COHORT = f"""
SELECT *, year(policyEffectiveDate)::INT AS Year, month(policyEffectiveDate)::INT AS Month,
    (policyEffectiveDate - DATE '2021-03-01')::INT AS DaysSinceMarch2021, {_POLICY_YEAR}::BIGINT AS YearsSinceMarch2021
FROM policies WHERE {_COHORT_FILTER} AND propertyState = 'FL'"""

FLORIDA_FIRST_YEAR_CHANGES = f"""
SELECT censusTract, originalNBDate, base_cost AS policyCost, later_cost AS policyCost_year_1,
    cost_change AS PolicyCostChange_year_1, ratio AS PolicyCostChangePercent_year_1
FROM ({_PAIRS}) WHERE propertyState = 'FL' AND policy_year = 1"""

FLORIDA_CHANGE_HISTOGRAMS = build_histogram_sql(
    f"SELECT policy_year, ratio AS x FROM ({FINITE_PAIRS}) WHERE propertyState = 'FL'",
    "SELECT n::INT AS policy_year FROM range(1, 5) AS years(n)",
    "policy_year",
    "pair_count",
)

NATIONAL_CHANGE_HISTOGRAMS = build_histogram_sql(
    f"SELECT propertyState, policy_year, ratio AS x FROM ({FINITE_PAIRS})",
    f"SELECT DISTINCT propertyState, n::INT AS policy_year FROM ({RENEWAL_TERMS}), range(1, 5) AS years(n)",
    "propertyState, policy_year",
    "pair_count",
)

METHOD_SWITCHES = """
WITH usable AS (
    SELECT * FROM policies WHERE occupancyType IN (1, 11) AND censusTract <> '' AND originalNBDate IS NOT NULL
        AND policyEffectiveDate IS NOT NULL AND policyCost > 0),
first_new AS (
    SELECT * FROM usable WHERE rateMethod = 'RatingEngine'
    QUALIFY row_number() OVER (PARTITION BY censusTract, originalNBDate ORDER BY policyEffectiveDate, id) = 1)
SELECT censusTract, originalNBDate, n.policyEffectiveDate AS switch_date,
    (n.policyEffectiveDate - o.policyEffectiveDate)::INT AS gap_days, o.id AS old_id, n.id AS new_id,
    o.policyCost AS old_cost, n.policyCost AS new_cost, least((new_cost - old_cost) / old_cost, 2) AS ratio
FROM first_new n JOIN usable o USING (censusTract, originalNBDate)
WHERE o.rateMethod <> 'RatingEngine' AND o.policyEffectiveDate < n.policyEffectiveDate
QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY o.policyEffectiveDate DESC, o.id) = 1"""

CHANGE_SUMMARY = f"""
SELECT propertyState, policy_year, count(*) AS pair_count, count(*) FILTER (cost_change > 0) AS increased_count,
    count(*) FILTER (cost_change < 0) AS decreased_count, count(*) FILTER (ratio = 2) AS capped_count,
    avg(cost_change) AS mean_change, avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM ({FINITE_PAIRS}) GROUP BY ALL"""

CHANGES_BY_BASE_DECILE = f"""
SELECT policy_year, (10 * cheaper // size + 1)::INT AS decile, count(*) AS pair_count, min(base_cost) AS min_base_cost,
    max(base_cost) AS max_base_cost, avg(cost_change) AS mean_change, avg(ratio) AS mean_ratio
FROM (
    SELECT *, rank() OVER (PARTITION BY policy_year ORDER BY base_cost) - 1 AS cheaper,
        count(*) OVER (PARTITION BY policy_year) AS size
    FROM ({FINITE_PAIRS}))
GROUP BY ALL"""

_KEY_YEARS = f"""
SELECT {_KEY}, policy_year, count(*) AS terms, min(FloodZoneType) AS zone,
    avg(policyCost) FILTER (policyCost > 0) AS cost
FROM ({RENEWAL_TERMS}) WHERE policy_year <= 4 GROUP BY ALL"""

KEY_FANOUT = f"""
WITH key_years AS ({_KEY_YEARS})
SELECT propertyState, l.policy_year, count(*) AS matched_keys,
    count(*) FILTER (b.terms = 1 AND l.terms = 1) AS one_to_one_keys, sum(b.terms * l.terms)::BIGINT AS pair_count,
    max(b.terms * l.terms) AS max_key_pairs, sum(b.terms * l.terms - least(b.terms, l.terms))::BIGINT AS surplus_pairs
FROM key_years b JOIN key_years l USING ({_KEY}) WHERE b.policy_year = 0 AND l.policy_year > 0 GROUP BY ALL"""

RETENTION = f"""
SELECT propertyState, n::INT AS policy_year, count(*) AS base_keys,
    count(*) FILTER (list_contains(present, n)) AS retained_keys,
    count(*) FILTER (list_has_all(present, range(n + 1))) AS unbroken_keys, retained_keys / base_keys AS retention
FROM (SELECT {_KEY}, list(policy_year) AS present FROM ({_KEY_YEARS}) GROUP BY ALL), range(1, 5) AS years(n)
WHERE list_contains(present, 0) GROUP BY propertyState, n"""

ZONE_TRANSITIONS = f"""
WITH key_years AS ({_KEY_YEARS}),
moves AS (
    SELECT l.policy_year, b.zone AS from_zone, l.zone AS to_zone, count(*) AS key_count
    FROM key_years b JOIN key_years l USING ({_KEY})
    WHERE b.policy_year = 0 AND l.policy_year > 0 AND b.terms = 1 AND l.terms = 1 GROUP BY ALL)
SELECT *, key_count / sum(key_count) OVER (PARTITION BY policy_year, from_zone) AS share FROM moves"""

ONE_TO_ONE_CHANGES = f"""
WITH single AS (
    SELECT *, {_POLICY_YEAR}::INT AS policy_year FROM (SELECT min(id) AS id, * EXCLUDE (id) FROM policies GROUP BY ALL)
    WHERE {_COHORT_FILTER} AND originalNBDate < DATE '2021-04-01'
    QUALIFY count(*) OVER (PARTITION BY {_KEY}, policy_year) = 1)
SELECT b.id AS base_id, l.policy_year, l.id AS later_id, propertyState, censusTract, b.policyCost AS base_cost,
    l.policyCost AS later_cost, least((later_cost - base_cost) / base_cost, 2) AS ratio
FROM single b JOIN single l USING ({_KEY})
WHERE b.policy_year = 0 AND l.policy_year BETWEEN 1 AND 4 AND b.policyCost > 0 AND l.policyCost > 0"""

YEARLY_GROWTH = f"""
WITH key_years AS ({_KEY_YEARS}),
steps AS (
    SELECT propertyState, l.policy_year, least(l.cost / e.cost - 1, 2) AS growth
    FROM key_years e JOIN key_years l USING ({_KEY})
    WHERE l.policy_year = e.policy_year + 1 AND e.cost IS NOT NULL AND l.cost IS NOT NULL)
SELECT propertyState, policy_year, count(*) AS key_count, avg(growth) AS mean_growth,
    quantile_cont(growth, 0.5) AS p50_growth, quantile_cont(growth, 0.9) AS p90_growth
FROM steps GROUP BY ALL"""

TRACT_TRAJECTORIES = f"""
SELECT propertyState, censusTract,
    {", ".join(f"count(*) FILTER (policy_year = {n}) AS pairs_year_{n}" for n in range(1, 5))},
    {", ".join(f"avg(ratio) FILTER (policy_year = {n}) AS ratio_year_{n}" for n in range(1, 5))}
FROM ({FINITE_PAIRS}) GROUP BY ALL"""

STEEPEST_TRACTS = f"""
SELECT propertyState,
    row_number() OVER (PARTITION BY propertyState ORDER BY round(avg(ratio), 9) DESC, censusTract)::INT AS tract_rank,
    censusTract, count(*) AS pair_count, avg(ratio) AS mean_ratio
FROM ({FINITE_PAIRS}) WHERE policy_year = 4
GROUP BY propertyState, censusTract HAVING count(*) >= 5 QUALIFY tract_rank <= 10"""

RATE_CHANGE_CORRELATION = f"""
WITH points AS (
    SELECT policy_year, y, AverageBasicBuildingRate AS x
    FROM (SELECT policy_year, censusTract, FloodZoneType, avg(ratio) AS y FROM ({FINITE_PAIRS}) GROUP BY ALL)
        LEFT JOIN ({TRACT_MEANS}) USING (censusTract, FloodZoneType))
SELECT policy_year, count(x) AS matched_groups, count(*) - count(x) AS unmatched_groups,
    regr_avgx(y, x) AS mean_rate, regr_avgy(y, x) AS mean_ratio,
    CASE WHEN least(regr_sxx(y, x), regr_syy(y, x)) > 1e-24 THEN corr(y, x) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(y, x) END AS slope
FROM points GROUP BY policy_year"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE hot AS (
    SELECT latitude, longitude, count(*) AS pair_count FROM ({_PAIRS})
    WHERE policy_year = 3 AND base_cost > 0 AND later_cost > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2 AND 2 * count(*) FILTER (later_cost > 1.4 * base_cost) >= count(*)),
reached AS (
    SELECT *, latitude AS north, longitude AS east FROM hot
    UNION
    SELECT r.latitude, r.longitude, r.pair_count, h.latitude, h.longitude
    FROM reached r JOIN hot h ON abs(h.latitude - north) <= 0.1 AND abs(h.longitude - east) <= 0.1)
SELECT latitude, longitude, pair_count, min([north, east])[1] AS region_latitude,
    min([north, east])[2] AS region_longitude, count(*) AS region_cells
FROM reached GROUP BY latitude, longitude, pair_count"""

_KEY_COSTS = f"""
SELECT {_KEY}, policy_year, sum(policyCost)::DOUBLE / count(*) AS cost
FROM ({RENEWAL_TERMS}) WHERE policyCost > 0 AND policy_year <= 4 GROUP BY ALL"""

CHANGE_DECOMPOSITION = f"""
WITH costs AS ({_KEY_COSTS}),
base AS (SELECT {_KEY}, n::INT AS policy_year, cost AS b FROM costs, range(1, 5) years(n) WHERE costs.policy_year = 0),
later AS (SELECT {_KEY}, policy_year, cost AS l FROM costs WHERE policy_year > 0)
SELECT propertyState, policy_year, count(l - b) AS staying_keys, count(b) - count(l - b) AS leaving_keys,
    count(l) - count(l - b) AS entering_keys, avg(b) AS base_mean, avg(l) AS later_mean, avg(l - b) AS repricing,
    avg(b) FILTER (l > 0) - avg(b) AS leaving, avg(l) - avg(l) FILTER (b > 0) AS entering
FROM base FULL JOIN later USING ({_KEY}, policy_year) GROUP BY ALL"""

INCREASE_STREAKS = f"""
WITH RECURSIVE costs AS ({_KEY_COSTS}),
tracked AS (
    SELECT *, cost AS base_cost, true AS climbing FROM costs WHERE policy_year = 0
    UNION ALL
    SELECT costs.*, base_cost, climbing AND costs.cost * 100 >= tracked.cost * 115
    FROM tracked JOIN costs USING ({_KEY}) WHERE costs.policy_year = tracked.policy_year + 1)
SELECT propertyState, policy_year, count(*) AS tracked_keys, count(*) FILTER (climbing) AS climbing_keys,
    climbing_keys / tracked_keys AS climbing_share, avg(cost / base_cost - 1) FILTER (climbing) AS climbers_ratio
FROM tracked WHERE policy_year > 0 GROUP BY propertyState, policy_year"""
