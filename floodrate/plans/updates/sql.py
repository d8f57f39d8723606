"""DuckDB SQL equivalents of the update jobs, which fully recompute each result."""

from floodrate.plans.changes.sql import COST_CHANGE_PAIRS, NATIONAL_CHANGE_HISTOGRAMS
from floodrate.plans.rates.sql import (
    RATE_LIST,
    build_tract_summary_sql,
    build_rate_means_sql,
    build_rating_cohort_sql,
)
from floodrate.plans.updates.versions import RECORD_COLUMNS

_VERSIONS = """
SELECT *, row_number() OVER record::INT AS version, lead(released_at) OVER record AS valid_to
FROM (
    SELECT *, false AS withdrawn FROM policies
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) FROM policy_updates WHERE id IS NOT NULL)
WINDOW record AS (PARTITION BY id ORDER BY released_at NULLS FIRST, update_id)"""

MERGED_POLICIES = f"""
SELECT id, {", ".join(RECORD_COLUMNS)}, update_id AS last_update_id
FROM ({_VERSIONS}) WHERE valid_to IS NULL AND NOT withdrawn"""

VERSION_HISTORY = f"""
SELECT id, version, update_id, released_at AS valid_from, valid_to, withdrawn,
    valid_to IS NULL AND NOT withdrawn AS is_current, censusTract, ratedFloodZone, policyCost
FROM ({_VERSIONS})"""

UPDATED_TRACT_SUMMARY = build_tract_summary_sql(f"({MERGED_POLICIES})")

UPDATED_PAIRS = f"WITH updated AS ({MERGED_POLICIES}) {COST_CHANGE_PAIRS.replace('policies', 'updated')}"

UPDATED_HISTOGRAMS = f"""
WITH updated AS ({MERGED_POLICIES}) SELECT * FROM ({NATIONAL_CHANGE_HISTOGRAMS.replace("policies", "updated")})"""

RESTATED_PAIRS = f"""
SELECT base_id, later_id, propertyState, policy_year,
    CASE WHEN old.base_id IS NULL THEN 'added' WHEN new.base_id IS NULL THEN 'removed' ELSE 'revised' END AS change,
    old.base_cost AS old_base_cost, old.later_cost AS old_later_cost, old.ratio AS old_ratio,
    new.base_cost AS new_base_cost, new.later_cost AS new_later_cost, new.ratio AS new_ratio
FROM ({COST_CHANGE_PAIRS}) old FULL JOIN ({UPDATED_PAIRS}) new USING (base_id, later_id, propertyState, policy_year)
WHERE change <> 'revised' OR old_base_cost IS DISTINCT FROM new_base_cost
    OR old_later_cost IS DISTINCT FROM new_later_cost"""

_DIFFERENCES = " UNION ALL ".join(
    f"""
    SELECT this.released_at, '{name}' AS column_name, prior.{name} IS NULL AS filled, this.{name} IS NULL AS cleared
    FROM steps WHERE prior.{name} IS DISTINCT FROM this.{name}"""
    for name in RECORD_COLUMNS
)

REVISED_FIELDS = f"""
WITH versions AS ({_VERSIONS}),
steps AS MATERIALIZED (
    SELECT prior, this FROM versions prior JOIN versions this ON prior.id = this.id AND prior.version + 1 = this.version
    WHERE NOT prior.withdrawn AND NOT this.withdrawn)
SELECT released_at::DATE AS release_date, column_name, count(*) FILTER (filled) AS filled_count,
    count(*) FILTER (cleared) AS cleared_count, count(*) FILTER (NOT filled AND NOT cleared) AS changed_count
FROM ({_DIFFERENCES}) GROUP BY ALL"""

RATES_BY_RELEASE = f"""
WITH versions AS ({_VERSIONS}),
members AS ({build_rating_cohort_sql("versions")} AND NOT withdrawn),
parts AS (SELECT id, version, struct_pack(censusTract, FloodZoneType, {RATE_LIST}) AS part FROM members),
changes AS (
    SELECT released_at::DATE AS release_date, part, lag(part) OVER (PARTITION BY id ORDER BY version) AS replaced
    FROM versions LEFT JOIN parts USING (id, version) QUALIFY part IS DISTINCT FROM replaced),
touched AS (SELECT DISTINCT unnest([part.FloodZoneType, replaced.FloodZoneType]) AS zone, release_date FROM changes)
SELECT zone AS FloodZoneType, release_date, count(id) AS policy_count, {build_rate_means_sql()}
FROM touched LEFT JOIN members ON members.FloodZoneType = zone
    AND coalesce(released_at::DATE, '-infinity') <= coalesce(release_date, '-infinity')
    AND coalesce(release_date, '-infinity') < coalesce(valid_to::DATE, 'infinity')
WHERE zone IS NOT NULL GROUP BY zone, release_date"""
