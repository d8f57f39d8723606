"""Cost change queries over the ``policies`` table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans import cohorts
from floodrate.plans.changes import (
    distribution,
    inference,
    jobs,
    keys,
    pairs,
    places,
    turnover,
)
from floodrate.plans.changes.pairing import Pairing
from floodrate.plans.changes.terms import (
    BASE_YEAR,
    LATER_YEARS,
    in_years,
    renewal_terms,
)
from floodrate.plans.rates.summary import compute_tract_means
from floodrate.sources.tables import read_table, table_path
from floodrate.workspace import new_scratch_path


def _read_national_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewal_terms(read_table(spark, data_dir, "policies"))


def _build_pairing(
    spark: SparkSession, data_dir: str, years: Sequence[int] = LATER_YEARS
) -> Pairing:
    return Pairing(
        _read_national_terms(spark, data_dir).filter(in_years([BASE_YEAR, *years])),
        years,
    )


def rate_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Florida's cost change histograms for policy years 1 to 4 and return the stored result."""
    return jobs.publish_state_histograms(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "histograms")
    )


def national_rate_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every state's cost change histograms for policy years 1 to 4 and return the stored result."""
    return jobs.publish_national_histograms(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "histograms")
    )


def cost_change_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every state's cost change histograms as SVG files and return the figures."""
    return jobs.draw_histograms(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "figures")
    )


def renewal_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Florida's renewal cohort of single-family policies, with each term assigned to a policy year."""
    return cohorts.renewal_cohort(
        read_table(spark, data_dir, "policies"), [cohorts.DEFAULT_STATE]
    )


def first_year_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Florida's cost changes between the base year and the first renewal year, one row per pair."""
    return pairs.cost_changes_for_year(
        renewal_terms(read_table(spark, data_dir, "policies"), [cohorts.DEFAULT_STATE]),
        1,
    )


def cost_change_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national cost changes for policy years 1 to 4, one row per pair."""
    return pairs.with_cost_changes(
        pairs.build_term_pairs(_read_national_terms(spark, data_dir))
    )


def recover_redrawn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cost changes for pairs missed because a census tract was redrawn and return the stored result."""
    return jobs.publish_redrawn_pairs(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "redrawn")
    )


def rating_method_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each policy's first cost under the new rating method with its last cost under the legacy method."""
    return pairs.find_method_switches(read_table(spark, data_dir, "policies"))


def state_cost_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and size of cost increases and decreases per state and policy year."""
    return distribution.summarize_changes(_build_pairing(spark, data_dir))


def approx_cost_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost change percentiles per state and policy year."""
    return distribution.estimate_percentiles(_build_pairing(spark, data_dir))


def approx_rate_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quick estimate of the national cumulative distribution of first-year cost changes."""
    return distribution.estimate_change_cdf(_build_pairing(spark, data_dir, years=[1]))


def cost_change_by_base_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cost changes by national base cost decile to compare low-cost and high-cost policies."""
    return distribution.changes_by_base_decile(_build_pairing(spark, data_dir))


def pair_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out from using tract and inception date as a proxy for a policy number."""
    return keys.key_fanout(_read_national_terms(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each state's base-year policies retained in later years."""
    return turnover.retention(_read_national_terms(spark, data_dir))


def cost_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in each state's mean cost into repricing, policy exit and policy entry effects."""
    return turnover.decompose_cost_change(_read_national_terms(spark, data_dir))


def steep_increase_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of policies with a steep increase every year, and thus not yet at full price."""
    return turnover.count_increase_streaks(_read_national_terms(spark, data_dir))


def flood_zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policy transitions between simplified flood zones from the base year to later years."""
    return keys.zone_transitions(_read_national_terms(spark, data_dir))


def one_to_one_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As a sensitivity check, return cost changes for one-to-one matches sold strictly before the study began."""
    return keys.one_to_one_changes(read_table(spark, data_dir, "policies"))


def year_over_year_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost changes between consecutive policy years rather than against the base year."""
    return keys.yearly_growth(_read_national_terms(spark, data_dir))


def renewal_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-state cost index that controls for policies entering or leaving the cohort."""
    return keys.cost_index(_read_national_terms(spark, data_dir))


def tract_cost_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's mean cost change for policy years 1 to 4, pivoted by year for mapping."""
    return places.tract_trajectories(_build_pairing(spark, data_dir))


def top_increase_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten tracts by mean cost increase as of policy year 4."""
    return places.steepest_tracts(_build_pairing(spark, data_dir, years=[4]))


def legacy_rate_vs_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate legacy rates with later cost changes across tracts and zones."""
    policies = read_table(spark, data_dir, "policies")
    return places.rate_change_correlation(
        renewal_terms(policies), compute_tract_means(cohorts.rating_cohort(policies))
    )


def increase_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with steep cost increases into contiguous regions."""
    return places.find_hotspot_regions(_read_national_terms(spark, data_dir))


def bootstrap_change_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the national mean cost change, clustering pairs by key."""
    return inference.bootstrap_mean_ratio_intervals(
        _read_national_terms(spark, data_dir)
    )


def cost_change_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress later cost changes on base cost, flood zone, subsidy and primary residence."""
    return inference.fit_change_regression(_read_national_terms(spark, data_dir))
