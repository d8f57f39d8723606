"""Jobs that publish the national report as numbered editions, each a consistent snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from floodrate.plans.changes.distribution import change_histograms, summarize_changes
from floodrate.plans.changes.pairing import Pairing
from floodrate.plans.changes.places import steepest_tracts
from floodrate.plans.changes.terms import (
    KEY,
    LATER_YEARS,
    STATE_YEAR,
    validate_years,
    renewal_terms,
)
from floodrate.plans.changes.turnover import retention
from floodrate.plans.cohorts import (
    RATING_COLUMNS,
    RENEWAL_COLUMNS,
    has_text,
    rating_cohort,
)
from floodrate.plans.rates.summary import (
    TOTAL_COLUMNS,
    TRACT_ZONE_KEYS,
    mean_rate_exprs,
    aggregate_rate_totals,
)
from floodrate.sources.batches import BATCH_COLUMN, AppendTable
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_tables
from floodrate.sources.tables import read_policies
from floodrate.workspace import reliable_checkpoint


def publish_report(
    spark: SparkSession,
    policies_path: str,
    output_dir: str,
    years: Sequence[int] = LATER_YEARS,
) -> DataFrame:
    """Publish a new edition of the national report of rate levels and cost changes.

    Tables: ``state_rates``, ``zone_rates``, ``tract_rates``, ``cost_changes``, ``retention`` and ``steepest_tracts``.
    Chart data: ``change_histograms``. All derive from the same checkpointed input and are written to ``editions/N``.
    The ``overview`` is written last and commits the edition, so readers never see mixed output from two runs.

    Returns the overview: one row per state and later policy year with the report's key metrics.
    """
    years = validate_years(years)
    policies = read_policies(spark, policies_path, [*RATING_COLUMNS, *RENEWAL_COLUMNS])
    rated_policies = rating_cohort(policies).filter(has_text("propertyState"))
    tract_totals = reliable_checkpoint(
        aggregate_rate_totals(rated_policies, ["propertyState", *TRACT_ZONE_KEYS])
    )
    terms = reliable_checkpoint(
        renewal_terms(policies).select(
            *KEY, "policyEffectiveDate", "policy_year", "policyCost"
        )
    )
    pairing = Pairing(terms, years)

    overview_table = _overview_table(spark, output_dir)
    edition = max(overview_table.batches(), default=0) + 1
    sections = {
        "state_rates": _aggregate_rate_levels(tract_totals, "propertyState"),
        "zone_rates": _aggregate_rate_levels(
            tract_totals, "propertyState", "FloodZoneType"
        ),
        "tract_rates": _aggregate_rate_levels(
            tract_totals, "propertyState", *TRACT_ZONE_KEYS
        ),
        "cost_changes": summarize_changes(pairing),
        "retention": retention(terms, years[-1]),
        "steepest_tracts": steepest_tracts(pairing),
        "change_histograms": change_histograms(pairing),
    }
    written_sections = write_tables(_edition_dir(output_dir, edition), **sections)
    overview_table.append(_build_overview(written_sections, years), edition)
    return overview_table.read([edition]).drop(BATCH_COLUMN)


def read_section(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the named table from the latest committed edition."""
    editions = _overview_table(spark, output_dir).batches()
    if not editions:
        raise FileNotFoundError(f"No complete edition in {output_dir}")
    return spark.read.parquet(join_path(_edition_dir(output_dir, editions[-1]), name))


def _overview_table(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(spark, join_path(output_dir, "overview"))


def _edition_dir(output_dir: str, edition: int) -> str:
    return join_path(output_dir, "editions", str(edition))


def _aggregate_rate_levels(tract_totals: DataFrame, *group_keys: str) -> DataFrame:
    totals = tract_totals.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )
    return totals.select(*group_keys, "policy_count", *mean_rate_exprs())


def _build_overview(sections: dict[str, DataFrame], years: Sequence[int]) -> DataFrame:
    rates = sections["state_rates"].withColumnRenamed("policy_count", "rated_policies")
    states = rates.join(
        sections["change_histograms"].select("propertyState").distinct(),
        "propertyState",
        "full",
    )
    return (
        states.withColumn("policy_year", explode(lit(list(years))))
        .join(sections["cost_changes"], STATE_YEAR, "left")
        .join(
            sections["retention"].select(*STATE_YEAR, "base_keys", "retention"),
            STATE_YEAR,
            "left",
        )
        .fillna(
            0,
            [
                "rated_policies",
                "pair_count",
                "increased_count",
                "decreased_count",
                "capped_count",
                "base_keys",
            ],
        )
    )
