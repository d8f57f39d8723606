"""Queries that apply each step of the main jobs in isolation to a full table in a data directory.

They reuse the same rules as the jobs and return each step's input alongside its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from floodrate.functions import costs, dates
from floodrate.functions.cells import strip_label
from floodrate.functions.rates import RATES
from floodrate.operators import histogram as binning
from floodrate.plans import cohorts
from floodrate.plans.changes.pairs import build_term_pairs
from floodrate.plans.changes.terms import BASE_YEAR, KEY, in_years, renewal_terms
from floodrate.plans.landing.audit import audit_entries
from floodrate.plans.landing.manifests import get_expected_checksums, parse_manifests
from floodrate.plans.pages import tables
from floodrate.plans.rates.summary import compute_tract_means
from floodrate.sources.sinks import write_parquet
from floodrate.sources.tables import read_table
from floodrate.workspace import new_scratch_path


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the policy table and validate its schema."""
    return read_table(spark, data_dir, "policies")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policy table as Parquet and read it back."""
    return write_parquet(
        parquet_scan(spark, data_dir), new_scratch_path(spark, "policies")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the policy columns used by the rating and renewal cohorts."""
    columns = dict.fromkeys(["id", *cohorts.RATING_COLUMNS, *cohorts.RENEWAL_COLUMNS])
    return parquet_scan(spark, data_dir).select(*columns)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered updates, which are identical in every column."""
    return read_table(spark, data_dir, "policy_updates").distinct()


def _filter_policies(
    spark: SparkSession, data_dir: str, predicate: Column, *columns: str
) -> DataFrame:
    return parquet_scan(spark, data_dir).filter(predicate).select("id", *columns)


def filter_rating_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms that took effect in the last year of the old rating method."""
    return _filter_policies(
        spark, data_dir, cohorts.rating_rules()["period"], "policyEffectiveDate"
    )


def filter_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms that took effect on or after the study start date."""
    return _filter_policies(
        spark, data_dir, cohorts.renewal_rules()["period"], "policyEffectiveDate"
    )


def filter_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms for single-family homes."""
    return _filter_policies(
        spark, data_dir, cohorts.is_single_family(), "occupancyType"
    )


def filter_rate_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms with a non-null rating method other than the new one."""
    return _filter_policies(
        spark, data_dir, cohorts.rating_rules()["method"], "rateMethod"
    )


def filter_nonempty_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms that have both a tract and a flood zone."""
    return _filter_policies(
        spark,
        data_dir,
        cohorts.rating_rules()["location"],
        "censusTract",
        "ratedFloodZone",
    )


def filter_subsidy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms whose subsidy type is eligible for the rating cohort."""
    return _filter_policies(
        spark, data_dir, cohorts.rating_rules()["subsidy"], "subsidizedRateType"
    )


def filter_inception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms with a policy inception date before 2021 or in January to March of any year."""
    return _filter_policies(
        spark, data_dir, cohorts.renewal_rules()["inception"], "originalNBDate"
    )


def filter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms in Florida."""
    return _filter_policies(
        spark,
        data_dir,
        cohorts.renewal_rules([cohorts.DEFAULT_STATE])["state"],
        "propertyState",
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month of each term's effective date."""
    effective_dates = parquet_scan(spark, data_dir).select("id", "policyEffectiveDate")
    return effective_dates.withColumns(dates.calendar_parts(col("policyEffectiveDate")))


def days_since_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from the policy year anchor date to each term's effective date."""
    days = dates.days_since_anchor(col("policyEffectiveDate"))
    return parquet_scan(spark, data_dir).select(
        "id", "policyEffectiveDate", days.alias("DaysSinceMarch2021")
    )


def policy_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the policy year of each term."""
    year = dates.policy_year(col("policyEffectiveDate"))
    return parquet_scan(spark, data_dir).select(
        "id", "policyEffectiveDate", year.alias("YearsSinceMarch2021")
    )


def flag_all_zero_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's rates with a flag for whether all four are zero."""
    return cohorts.flag_zero_rates(parquet_scan(spark, data_dir).select("id", *RATES))


def null_zero_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a term's rates to null when all four are zero."""
    return cohorts.nullify_all_zero_rates(
        parquet_scan(spark, data_dir).select("id", *RATES)
    )


def cast_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each term's rates to double."""
    return parquet_scan(spark, data_dir).select(
        "id", *(col(rate).cast("double") for rate in RATES)
    )


def normalize_flood_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's raw flood zone code and its normalized zone type."""
    return cohorts.with_zone_type(
        parquet_scan(spark, data_dir).select("id", "ratedFloodZone")
    )


def mean_rates_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tract rate summary without writing any output."""
    return compute_tract_means(cohorts.rating_cohort(parquet_scan(spark, data_dir)))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of policy cost for each occupancy type."""
    return binning.histogram(
        parquet_scan(spark, data_dir), ["occupancyType"], "policyCost"
    )


def slice_policy_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the join key and cost of the renewal cohort's base-year terms."""
    terms = renewal_terms(parquet_scan(spark, data_dir))
    return terms.filter(in_years([BASE_YEAR])).select("id", *KEY, "policyCost")


def pair_policy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each base-year term to every later term with the same key."""
    return build_term_pairs(renewal_terms(parquet_scan(spark, data_dir)))


def cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost change in dollars for each pair of base-year and later terms."""
    change = costs.cost_change(col("base_cost"), col("later_cost"))
    return pair_policy_years(spark, data_dir).select("*", change.alias("cost_change"))


def cost_change_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's uncapped relative cost change."""
    ratio = costs.change_ratio(col("base_cost"), col("later_cost"))
    return pair_policy_years(spark, data_dir).select("*", ratio.alias("uncapped_ratio"))


def cap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's relative cost change before and after capping."""
    return cost_change_ratio(spark, data_dir).withColumn(
        "ratio", costs.cap_ratio(col("uncapped_ratio"))
    )


def extract_first_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data rows of each page's first table as arrays of raw cell text."""
    rows = tables.explode_grid_rows(
        tables.extract_first_tables(read_table(spark, data_dir, "html_pages"))
    )
    return rows.filter("section = 'data'").drop("section")


def strip_label_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each data cell before and after stripping its label prefix."""
    cells = tables.explode_grid_cells(
        tables.extract_first_tables(read_table(spark, data_dir, "html_pages"))
    )
    data_cells = cells.filter("section = 'data'").drop("section")
    return data_cells.withColumn("stripped_text", strip_label(col("cell_text")))


def clean_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and cleaned data cells of every page without writing any output."""
    return tables.explode_typed_cells(
        tables.explode_typed_bands(
            tables.extract_typed_tables(read_table(spark, data_dir, "html_pages"))
        )
    )


def _select_audit_findings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    entries = get_expected_checksums(
        parse_manifests(read_table(spark, data_dir, "manifests"))
    )
    audit_results = audit_entries(entries, read_table(spark, data_dir, "landed_files"))
    return audit_results.select("manifest_id", "entry_index", "filename", *columns)


def detect_stale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the manifest entries whose files need to be downloaded."""
    return _select_audit_findings(spark, data_dir, "present", "needs_download")


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected and actual checksums of each file listed in a manifest."""
    return _select_audit_findings(spark, data_dir, "expected", "digest", "verification")
