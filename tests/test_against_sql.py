"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from floodrate.plans.changes import queries as changes
from floodrate.plans.changes import sql as changes_sql
from floodrate.plans.landing import queries as landing
from floodrate.plans.landing import sql as landing_sql
from floodrate.plans.rates import queries as rates
from floodrate.plans.rates import sql as rates_sql
from floodrate.plans.records import queries as records
from floodrate.plans.records import sql as records_sql
from floodrate.plans.report import queries as report
from floodrate.plans.report import sql as report_sql
from floodrate.plans.steps import queries as steps
from floodrate.plans.steps import sql as steps_sql
from floodrate.plans.updates import queries as updates
from floodrate.plans.updates import sql as updates_sql
from floodrate.streaming import queries as streaming
from floodrate.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

ANALYSES = {
    rates.tract_rate_summary: rates_sql.TRACT_MEANS,
    rates.clean_rating_cohort: rates_sql.RATING_COHORT,
    rates.monthly_policy_counts: rates_sql.COUNTS_BY_MONTH,
    rates.subsidy_type_counts: rates_sql.COUNTS_BY_SUBSIDY,
    rates.attach_tract_means: rates_sql.POLICIES_WITH_TRACT_MEANS,
    rates.tract_coverage_summary: rates_sql.TRACT_COVERAGE,
    rates.tract_rate_distribution: rates_sql.RATE_DISTRIBUTION,
    rates.rate_rollup_by_geography: rates_sql.RATES_BY_GEOGRAPHY,
    rates.rate_histograms_by_zone: rates_sql.ZONE_HISTOGRAMS,
    rates.tract_rate_outliers: rates_sql.RATE_OUTLIERS,
    rates.clipped_tract_means: rates_sql.CLIPPED_BUILDING_RATES,
    changes.rate_change_distribution: changes_sql.FLORIDA_CHANGE_HISTOGRAMS,
    changes.national_rate_change_distribution: changes_sql.NATIONAL_CHANGE_HISTOGRAMS,
    changes.renewal_cohort: changes_sql.FLORIDA_RENEWAL_COHORT,
    changes.first_year_cost_changes: changes_sql.FLORIDA_FIRST_YEAR_CHANGES,
    changes.cost_change_pairs: changes_sql.COST_CHANGE_PAIRS,
    changes.recover_redrawn_pairs: changes_sql.REDRAWN_PAIRS,
    changes.pair_key_fanout: changes_sql.KEY_FANOUT,
    changes.flood_zone_transitions: changes_sql.ZONE_TRANSITIONS,
    changes.state_cost_change_summary: changes_sql.CHANGE_SUMMARY,
    changes.tract_cost_trajectories: changes_sql.TRACT_TRAJECTORIES,
    changes.top_increase_tracts: changes_sql.STEEPEST_TRACTS,
    changes.one_to_one_cost_changes: changes_sql.ONE_TO_ONE_CHANGES,
    changes.year_over_year_cost_changes: changes_sql.YEARLY_GROWTH,
    changes.cohort_retention: changes_sql.RETENTION,
    changes.cost_change_decomposition: changes_sql.CHANGE_DECOMPOSITION,
    changes.steep_increase_streaks: changes_sql.INCREASE_STREAKS,
    changes.legacy_rate_vs_cost_change: changes_sql.RATE_CHANGE_CORRELATION,
    changes.rating_method_switch: changes_sql.METHOD_SWITCHES,
    changes.cost_change_by_base_decile: changes_sql.CHANGES_BY_BASE_DECILE,
    changes.increase_hotspot_regions: changes_sql.HOTSPOT_REGIONS,
    report.national_study_report: report_sql.REPORT_OVERVIEW,
    records.distinct_policy_records: records_sql.DISTINCT_RECORDS,
    records.partition_policies_by_state: records_sql.TOTALS_BY_STATE_AND_YEAR,
    records.export_policies_csv: records_sql.CSV_ROUND_TRIP_POLICIES,
    records.policy_column_profile: records_sql.COLUMN_PROFILE,
    records.quarantine_invalid_policies: records_sql.INVALID_RECORDS,
    records.cohort_filter_funnel: records_sql.FILTER_FUNNEL,
    records.zone_and_zero_rate_audit: records_sql.ZONE_AUDIT,
    records.policies_in_force_by_month: records_sql.IN_FORCE_BY_MONTH,
    records.monthly_cost_trend: records_sql.COST_TREND,
    records.link_policy_histories: records_sql.POLICY_HISTORIES,
    records.tract_crosswalk: records_sql.TRACT_MOVES,
    records.earned_cost_by_year: records_sql.EARNED_BY_YEAR,
    updates.merge_policy_updates: updates_sql.MERGED_POLICIES,
    updates.policy_version_history: updates_sql.VERSION_HISTORY,
    updates.refresh_tract_summary: updates_sql.UPDATED_TRACT_SUMMARY,
    updates.restate_cost_changes: updates_sql.RESTATED_PAIRS,
    updates.revised_field_counts: updates_sql.REVISED_FIELDS,
    updates.zone_rates_by_release: updates_sql.RATES_BY_RELEASE,
    landing.validate_manifests: landing_sql.MANIFEST_STATUS,
    landing.read_manifest_entries: landing_sql.MANIFEST_ENTRIES,
    landing.unlisted_landed_files: landing_sql.UNLISTED_FILES,
    landing.manifest_conflicts: landing_sql.CONFLICTS,
    streaming.stream_tract_rate_summary: streaming_sql.TRACT_SUMMARY_WITH_COUNTS,
    streaming.stream_merge_policy_updates: streaming_sql.MERGED_MAIN_COLUMNS,
    streaming.stream_cost_change_pairs: streaming_sql.FLORIDA_PAIRS,
    streaming.stream_release_counts: streaming_sql.RELEASE_COUNTS,
}

STEPS = {
    steps.parquet_scan: steps_sql.ALL_POLICIES,
    steps.parquet_sink: steps_sql.ALL_POLICIES,
    steps.project_columns: steps_sql.COHORT_COLUMNS,
    steps.filter_rating_window: steps_sql.TERMS_IN_RATING_PERIOD,
    steps.filter_since_cutoff: steps_sql.TERMS_SINCE_STUDY_START,
    steps.filter_occupancy: steps_sql.SINGLE_FAMILY_TERMS,
    steps.filter_rate_method: steps_sql.OLD_METHOD_TERMS,
    steps.filter_nonempty_keys: steps_sql.LOCATED_TERMS,
    steps.filter_subsidy_type: steps_sql.RATED_SUBSIDY_TERMS,
    steps.filter_inception: steps_sql.TERMS_SOLD_EARLY,
    steps.filter_state: steps_sql.FLORIDA_TERMS,
    steps.slice_policy_year: steps_sql.BASE_YEAR_TERMS,
    steps.pair_policy_years: steps_sql.TERM_PAIRS,
    steps.mean_rates_by_tract: rates_sql.TRACT_MEANS,
    steps.distinct_rows: steps_sql.DISTINCT_UPDATES,
    steps.histogram: steps_sql.COST_HISTOGRAMS_BY_OCCUPANCY,
    steps.calendar_parts: steps_sql.CALENDAR_PARTS,
    steps.days_since_anchor: steps_sql.DAYS_SINCE_ANCHOR,
    steps.policy_year: steps_sql.POLICY_YEARS,
    steps.flag_all_zero_rates: steps_sql.FLAGGED_RATES,
    steps.null_zero_rates: steps_sql.CLEANED_RATES,
    steps.normalize_flood_zone: steps_sql.SIMPLIFIED_ZONES,
    steps.cost_change: steps_sql.DOLLAR_CHANGES,
    steps.cost_change_ratio: steps_sql.UNCAPPED_RATIOS,
    steps.cap_ratio: steps_sql.RATIOS_BEFORE_AND_AFTER_CAP,
    steps.cast_rates: steps_sql.RATES_AS_DOUBLES,
}


@pytest.mark.parametrize("query", ANALYSES, scope="module")
def test_analysis_matches_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), ANALYSES[query], any_dir)


@pytest.mark.parametrize("step", STEPS)
def test_step_matches_sql(spark, awkward_dir, step):
    assert_matches_sql(step(spark, awkward_dir), STEPS[step], awkward_dir)
