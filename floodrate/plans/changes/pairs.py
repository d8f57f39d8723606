"""Cost changes with one row per pair. Aggregate statistics avoid materializing these rows; see ``pairing``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    min_by,
    struct,
)

from floodrate.functions.costs import capped_ratio, cost_change
from floodrate.functions.rates import uses_new_method
from floodrate.operators.joins import tiled_join
from floodrate.plans.changes.terms import (
    BASE_YEAR,
    JOIN_KEY,
    KEY,
    LATER_YEARS,
    split_base_and_later,
    in_years,
)
from floodrate.plans.cohorts import has_text, all_not_null, is_single_family
from floodrate.workspace import reliable_checkpoint

TERM_COLUMNS = ["id", *KEY, "policyEffectiveDate", "policy_year", "policyCost"]
BASE_COLUMNS = [*KEY, "base_id", "base_cost"]
LATER_COLUMNS = [*KEY, "later_id", "policy_year", "later_cost"]
PAIR_COLUMNS = ["base_id", "later_id", *KEY, "policy_year", "base_cost", "later_cost"]


def with_cost_changes(pairs: DataFrame) -> DataFrame:
    """Add ``cost_change`` and the capped ``ratio``; both are null if either cost is null."""
    base_cost = col("base_cost")
    later_cost = col("later_cost")
    return pairs.withColumns(
        {
            "cost_change": cost_change(base_cost, later_cost),
            "ratio": capped_ratio(base_cost, later_cost),
        }
    )


def build_term_pairs(terms: DataFrame, years: Sequence[int] = LATER_YEARS) -> DataFrame:
    """Join each base term to every later term with the same key, returning both ids and both costs."""
    eligible_terms = terms.filter(in_years([BASE_YEAR, *years]))
    base, later = split_base_and_later(
        reliable_checkpoint(eligible_terms.select(*TERM_COLUMNS)), years
    )
    return tiled_join(
        base.select(*BASE_COLUMNS), later.select(*LATER_COLUMNS), JOIN_KEY
    ).select(*PAIR_COLUMNS)


def build_incremental_pairs(
    new_terms: DataFrame, existing_terms: DataFrame, years: Sequence[int] = LATER_YEARS
) -> DataFrame:
    """Return the ``build_term_pairs`` rows added by ``new_terms``, without rebuilding pairs of ``existing_terms``."""
    is_new = col("is_new")
    terms = new_terms.withColumn("is_new", lit(True)).unionByName(
        existing_terms.withColumn("is_new", lit(False))
    )
    base, later = split_base_and_later(terms, years)
    # New base terms join to all later terms; existing base terms join only to new later terms.
    base = base.select(*BASE_COLUMNS, is_new.alias("new_base"))
    later = later.select(
        *LATER_COLUMNS,
        explode(array_distinct(array(lit(True), ~is_new))).alias("new_base"),
    )
    return tiled_join(base, later, [*JOIN_KEY, "new_base"]).select(*PAIR_COLUMNS)


def cost_changes_for_year(terms: DataFrame, year: int) -> DataFrame:
    """Return one state's pairs for a single later year, suffixing the later cost and change columns with that year."""
    return with_cost_changes(build_term_pairs(terms, [year])).select(
        "censusTract",
        "originalNBDate",
        col("base_cost").alias("policyCost"),
        col("later_cost").alias(f"policyCost_year_{year}"),
        col("cost_change").alias(f"PolicyCostChange_year_{year}"),
        col("ratio").alias(f"PolicyCostChangePercent_year_{year}"),
    )


def find_method_switches(policies: DataFrame) -> DataFrame:
    """Pair the first new-method term with the latest preceding legacy-method term, per tract and inception date.

    Terms are first deduplicated by day and rating method, keeping the smallest id, so each window partition holds at
    most two rows per calendar day regardless of key skew.
    """
    key_columns = ["censusTract", "originalNBDate"]
    valid_policies = policies.filter(
        is_single_family()
        & has_text("censusTract")
        & all_not_null("originalNBDate", "policyEffectiveDate", "rateMethod")
        & (col("policyCost") > 0)
    )
    daily_terms = valid_policies.groupBy(
        *key_columns,
        col("policyEffectiveDate").alias("day"),
        uses_new_method().alias("is_new"),
    ).agg(F.min("id").alias("id"), min_by("policyCost", "id").alias("cost"))
    # New-method terms sort first within a day, so the row before the first one has a strictly earlier date.
    window = Window.partitionBy(*reversed(key_columns)).orderBy("day", desc("is_new"))
    with_previous = daily_terms.withColumns(
        {
            "new_so_far": count_if("is_new").over(window),
            "old": lag(struct("day", "id", "cost")).over(window),
        }
    )
    return with_previous.filter("is_new and new_so_far = 1 and old is not null").select(
        *key_columns,
        col("day").alias("switch_date"),
        datediff("day", "old.day").alias("gap_days"),
        col("old.id").alias("old_id"),
        col("id").alias("new_id"),
        col("old.cost").alias("old_cost"),
        col("cost").alias("new_cost"),
        capped_ratio(col("old.cost"), col("cost")).alias("ratio"),
    )
