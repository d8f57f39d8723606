"""Recover pairs that the standard join misses because a property's census tract was redrawn between terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floodrate.operators.joins import lookup_join, tiled_join
from floodrate.plans.changes.keys import aggregate_by_later_year, term_count
from floodrate.plans.changes.pairs import BASE_COLUMNS, LATER_COLUMNS, with_cost_changes
from floodrate.plans.changes.terms import (
    KEY,
    LATER_YEARS,
    split_base_and_later,
    validate_years,
)
from floodrate.workspace import reliable_checkpoint

_SHARED_KEY_COLUMNS = ["originalNBDate", "propertyState"]


def redrawn_pairs(
    terms: DataFrame, tract_crosswalk: DataFrame, years: Sequence[int] = LATER_YEARS
) -> DataFrame:
    """Pair each year's unmatched base and later terms by mapping their tracts through ``tract_crosswalk``.

    ``tract_crosswalk`` has distinct rows of ``from_tract`` and ``to_tract``; mappings are not applied transitively or
    in reverse. Matches are resolved at the key level first, so only terms that will be paired are replicated.
    """
    years = validate_years(years)
    key_counts = aggregate_by_later_year(terms, term_count, years[-1]).filter(
        col("policy_year").isin(years)
    )
    unmatched_keys = key_counts.filter("(base.terms > 0) != (later.terms > 0)")
    unmatched_keys = reliable_checkpoint(
        unmatched_keys.select(
            *KEY, "policy_year", (col("base.terms") > 0).alias("is_base")
        )
    )
    base_keys = _as_from_tract(unmatched_keys.filter("is_base"))
    later_keys = _as_to_tract(unmatched_keys.filter("not is_base"))
    key_mapping = tiled_join(
        base_keys, tract_crosswalk.select("from_tract", "to_tract"), ["from_tract"]
    )
    key_mapping = reliable_checkpoint(
        key_mapping.join(
            later_keys, [*_SHARED_KEY_COLUMNS, "to_tract", "policy_year"], "left_semi"
        ).drop("is_base")
    )

    base, later = split_base_and_later(terms, years)
    matched_base = reliable_checkpoint(
        lookup_join(
            _as_from_tract(base.select(*BASE_COLUMNS)),
            key_mapping,
            [*_SHARED_KEY_COLUMNS, "from_tract"],
        )
    )
    matched_later = reliable_checkpoint(
        lookup_join(
            _as_to_tract(later.select(*LATER_COLUMNS)),
            key_mapping,
            [*_SHARED_KEY_COLUMNS, "to_tract", "policy_year"],
            "left_semi",
        )
    )
    pairs = with_cost_changes(
        tiled_join(
            matched_base,
            matched_later,
            [*_SHARED_KEY_COLUMNS, "to_tract", "policy_year"],
        )
    )
    location_columns = ["propertyState", "from_tract", "to_tract"]
    return pairs.select(
        "base_id",
        "later_id",
        *location_columns,
        "policy_year",
        "base_cost",
        "later_cost",
        "ratio"
    )


def _as_from_tract(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("censusTract", "from_tract")


def _as_to_tract(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("censusTract", "to_tract")
