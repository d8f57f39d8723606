"""The rate analyses in plain DuckDB SQL, written for clarity rather than speed."""

ZONE_TYPE = """CASE WHEN regexp_full_match(ratedFloodZone, '[AV](0[1-9]|[12][0-9]|30)') THEN ratedFloodZone[1]
    WHEN ratedFloodZone IN ('AHB', 'AOB') THEN ratedFloodZone[1:2] ELSE ratedFloodZone END"""

ALL_RATES_ZERO = """coalesce(basicBuildingRate = 0 AND additionalBuildingRate = 0
    AND basicContentsRate = 0 AND AdditionalContentsRate = 0, false)"""

RATE_LIST = "basicBuildingRate, additionalBuildingRate, basicContentsRate, AdditionalContentsRate"

CLEANED_RATE_EXPRS = ", ".join(
    f"if({ALL_RATES_ZERO}, NULL, {rate}) AS {rate}" for rate in RATE_LIST.split(", ")
)

IN_RATING_PERIOD = """((year(policyEffectiveDate) = 2021 AND month(policyEffectiveDate) >= 4)
    OR (year(policyEffectiveDate) = 2022 AND month(policyEffectiveDate) <= 3))"""


def build_rating_cohort_sql(table: str) -> str:
    """Build the query that selects the cleaned rating cohort from a table or subquery."""
    return f"""
    SELECT * REPLACE ({CLEANED_RATE_EXPRS}),
        year(policyEffectiveDate)::INT AS Year, month(policyEffectiveDate)::INT AS Month,
        {ALL_RATES_ZERO}::INT AS i_AllZeroRates, {ZONE_TYPE} AS FloodZoneType
    FROM {table}
    WHERE {IN_RATING_PERIOD} AND occupancyType IN (1, 11) AND rateMethod <> 'RatingEngine'
        AND censusTract <> '' AND ratedFloodZone <> '' AND subsidizedRateType IN ('N', 'P')"""


def build_rate_means_sql(over_clause: str = "") -> str:
    """Build the four mean rate expressions as aggregates, or as window functions if ``over_clause`` is given."""
    return f"""avg(basicBuildingRate::DOUBLE) {over_clause} AS AverageBasicBuildingRate,
    avg(additionalBuildingRate::DOUBLE) {over_clause} AS AverageAdditionalBuildingRate,
    avg(basicContentsRate::DOUBLE) {over_clause} AS AverageBasicContentsRate,
    avg(AdditionalContentsRate::DOUBLE) {over_clause} AS AverageAdditionalContentsRate"""


def build_tract_summary_sql(table: str) -> str:
    """Build the tract summary query, including policy counts, for a table or subquery."""
    return f"""
    SELECT censusTract, FloodZoneType, count(*) AS policy_count, {build_rate_means_sql()}
    FROM ({build_rating_cohort_sql(table)}) GROUP BY ALL"""


def build_histogram_sql(
    values_sql: str, groups_sql: str, keys: str, count_alias: str
) -> str:
    """Build a 100-bin histogram query over column ``x`` of ``values_sql`` for each row of ``groups_sql``.

    The query tests every value against every bin.
    """
    join_condition = " AND ".join(
        f"bins.{key} IS NOT DISTINCT FROM vals.{key}" for key in keys.split(", ")
    )
    return f"""
    WITH vals AS ({values_sql}),
    extremes AS (
        SELECT bins.*, min(x) AS lo, max(x) AS hi FROM ({groups_sql}) bins LEFT JOIN vals ON {join_condition} GROUP BY ALL),
    spans AS (
        SELECT {keys}, coalesce(if(lo = hi, lo - 0.5, lo), 0) AS low, coalesce(if(lo = hi, hi + 0.5, hi), 1) AS high
        FROM extremes),
    bins AS (
        SELECT {keys}, i::INT AS bin, i * ((high - low) / 100) + low AS lower_edge,
            if(i = 99, high, (i + 1) * ((high - low) / 100) + low) AS upper_edge
        FROM spans, range(100) AS numbers(i))
    SELECT bins.*, count(x) AS {count_alias}
    FROM bins LEFT JOIN vals ON {join_condition} AND x >= lower_edge AND x < if(bin = 99, 'inf'::DOUBLE, upper_edge)
    GROUP BY ALL"""


RATING_COHORT = build_rating_cohort_sql("policies")

TRACT_MEANS = f"""
SELECT DISTINCT censusTract, FloodZoneType, {build_rate_means_sql("OVER tract")}
FROM ({RATING_COHORT}) WINDOW tract AS (PARTITION BY censusTract, FloodZoneType)"""

POLICIES_WITH_TRACT_MEANS = f"""
SELECT id, censusTract, FloodZoneType, {RATE_LIST}, {build_rate_means_sql("OVER tract")}
FROM ({RATING_COHORT}) WINDOW tract AS (PARTITION BY censusTract, FloodZoneType)"""

COUNTS_BY_MONTH = f"SELECT Year, Month, count(*) AS count FROM ({RATING_COHORT}) GROUP BY ALL ORDER BY ALL"

COUNTS_BY_SUBSIDY = f"SELECT subsidizedRateType, count(*) AS count FROM ({RATING_COHORT}) GROUP BY ALL ORDER BY ALL"

TRACT_COVERAGE = f"""
SELECT censusTract, FloodZoneType, count(*) AS policy_count,
    count(*) FILTER (subsidizedRateType = 'P') AS subsidized_count,
    count(*) FILTER (totalBuildingInsuranceCoverage > 0) AS building_count,
    count(*) FILTER (totalContentsInsuranceCoverage > 0) AS contents_count,
    coalesce(sum(totalBuildingInsuranceCoverage), 0)::BIGINT AS building_coverage,
    coalesce(sum(totalContentsInsuranceCoverage), 0)::BIGINT AS contents_coverage,
    coalesce(sum(policyCost), 0)::BIGINT AS total_cost,
    1000 * total_cost / nullif(building_coverage + contents_coverage, 0) AS cost_per_thousand
FROM ({RATING_COHORT}) GROUP BY censusTract, FloodZoneType"""

RATES_BY_GEOGRAPHY = f"""
SELECT level, CASE level WHEN 'county' THEN censusTract[1:5] WHEN 'state' THEN censusTract[1:2] ELSE 'US' END AS area,
    FloodZoneType, count(*) AS policy_count, count(DISTINCT censusTract) AS tract_count, {build_rate_means_sql()}
FROM ({RATING_COHORT}), (VALUES ('county'), ('state'), ('nation')) AS levels(level)
WHERE regexp_full_match(censusTract, '[0-9]{{11}}') GROUP BY ALL"""

_RATE_VALUES = f"""
SELECT censusTract, FloodZoneType, rate_name, rate::DOUBLE AS x
FROM (UNPIVOT ({RATING_COHORT}) ON {RATE_LIST} INTO NAME rate_name VALUE rate)"""

RATE_DISTRIBUTION = f"""
SELECT censusTract, FloodZoneType, rate_name, count(*) AS value_count, min(x) AS min_rate,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_rate, stddev_samp(x) AS stddev_rate
FROM ({_RATE_VALUES}) GROUP BY ALL"""

ZONE_HISTOGRAMS = build_histogram_sql(
    _RATE_VALUES,
    "SELECT DISTINCT FloodZoneType, rate_name FROM vals",
    "FloodZoneType, rate_name",
    "value_count",
)

# Quartiles of integer thousandths are multiples of 0.25, which doubles represent exactly.
RATE_OUTLIERS = f"""
WITH rated AS (
    SELECT *, (basicBuildingRate * 1000)::BIGINT AS thousandths FROM ({RATING_COHORT})
    WHERE basicBuildingRate IS NOT NULL),
quartiles AS (
    SELECT censusTract, FloodZoneType, count(*) AS group_size,
        quantile_cont(thousandths, 0.25) AS low, quantile_cont(thousandths, 0.75) AS high
    FROM rated GROUP BY ALL)
SELECT id, censusTract, FloodZoneType, basicBuildingRate, group_size, low / 1000 AS q1, high / 1000 AS q3
FROM rated JOIN quartiles USING (censusTract, FloodZoneType)
WHERE group_size >= 5 AND (thousandths < low - 3 * (high - low) OR thousandths > high + 3 * (high - low))"""

CLIPPED_BUILDING_RATES = f"""
WITH RECURSIVE passes AS (
    SELECT censusTract, FloodZoneType, 0 AS pass, list(basicBuildingRate::DOUBLE) AS kept
    FROM ({RATING_COHORT}) WHERE basicBuildingRate IS NOT NULL GROUP BY censusTract, FloodZoneType
    UNION ALL
    SELECT censusTract, FloodZoneType, pass + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation + 1e-9] AS rest
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes WHERE len(kept) > 1)
    WHERE len(rest) < len(kept))
SELECT censusTract, FloodZoneType, max(len(kept)) AS value_count, min(len(kept)) AS kept_count,
    max(pass) AS round_count, arg_max(list_avg(kept), pass) AS clipped_mean
FROM passes GROUP BY ALL"""
