"""Record linkage that rebuilds policy histories from annual terms, which have no policy number.

Two terms are linked if they share a ``home`` key: the same tract, inception date and construction date. They are also
linked by a renewal (the ``handover`` column): the same ZIP code, construction date and building coverage, with one
ending on the day the other starts. Renewal links connect terms across redrawn tracts and reset inception dates. Nulls
and empty strings never match.

Pairwise links are never materialized, so a hot key shared by millions of terms costs no more than any other. Terms
are aggregated by home, and connected components are computed only over the few renewals that involve multiple homes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lpad,
    when,
    xxhash64,
)

from floodrate.functions.dates import days_since_anchor
from floodrate.functions.geography import AREA_DIGITS, is_tract_code
from floodrate.operators.components import connected_components
from floodrate.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    lookup_join,
)
from floodrate.plans.cohorts import has_text, all_not_null
from floodrate.workspace import reliable_checkpoint

_HOME_DATE_COLUMNS = ["originalNBDate", "originalConstructionDate"]
_BUILDING_KEYS = [
    "reportedZipCode",
    "originalConstructionDate",
    "totalBuildingInsuranceCoverage",
]
_RENEWAL_LINK_KEYS = [*_BUILDING_KEYS, "day"]
_UNPIVOT_TERM_DATES = (
    "stack(2, policyEffectiveDate, true, policyTerminationDate, false) AS (day, starts)"
)

MOVE_COLUMNS = (
    "censusTract",
    "reportedZipCode",
    *_HOME_DATE_COLUMNS,
    "policyEffectiveDate",
    "policyTerminationDate",
)


def build_policy_histories(policies: DataFrame) -> DataFrame:
    """Return each ``id`` with the minimum id, term count and earliest effective date of its policy history."""
    terms = policies.withColumn("home", _home_key())
    home_components = broadcast_if_small(_find_connected_homes(_find_home_links(terms)))
    history_terms = terms.join(home_components, "home", "left").select(
        "id", "policyEffectiveDate", coalesce("chain", "home").alias("history")
    )
    histories = history_terms.groupBy("history").agg(
        F.min("id").alias("history_id"),
        count("*").alias("term_count"),
        F.min("policyEffectiveDate").alias("first_effective"),
    )
    joined = join_group_summary(
        history_terms, histories, ["history"], size="term_count", spread_by=["id"]
    )
    return joined.select("id", "history_id", "term_count", "first_effective")


def infer_tract_moves(policies: DataFrame) -> DataFrame:
    """Infer from renewals which tracts homes were reassigned to when boundaries were redrawn.

    Here, a renewal is a day on which terms with the same ZIP code, inception date and construction date both end and
    start. It counts as a move if all ending terms share one tract and all starting terms another. ``share`` is the
    fraction of all moves out of ``from_tract``.
    """
    match_keys = ["reportedZipCode", *_HOME_DATE_COLUMNS]
    tract = col("tract")
    is_start = col("starts")
    valid = policies.filter(
        is_tract_code(col("censusTract"))
        & has_text("reportedZipCode")
        & all_not_null(*_HOME_DATE_COLUMNS)
    )
    events = valid.selectExpr(
        *match_keys, "bigint(censusTract) AS tract", _UNPIVOT_TERM_DATES
    ).filter(all_not_null("day"))

    def unique_tract(condition: Column) -> Column:
        min_tract = F.min(when(condition, tract))
        max_tract = F.max(when(condition, tract))
        return when(min_tract == max_tract, min_tract)

    renewals = events.groupBy(*match_keys, "day").agg(
        unique_tract(~is_start).alias("old"), unique_tract(is_start).alias("new")
    )
    old_tract, new_tract = (
        lpad(col(name).cast("string"), AREA_DIGITS["tract"], "0")
        for name in ("old", "new")
    )
    moves = reliable_checkpoint(
        renewals.filter("old != new")
        .groupBy(old_tract.alias("from_tract"), new_tract.alias("to_tract"))
        .agg(
            count("*").alias("move_count"),
            F.min("day").alias("first_move"),
            F.max("day").alias("last_move"),
        )
    )
    totals = moves.groupBy("from_tract").agg(F.sum("move_count").alias("total"))
    return (
        lookup_join(moves, totals, ["from_tract"])
        .withColumn("share", col("move_count") / col("total"))
        .drop("total")
    )


def _home_key() -> Column:
    """Build the composite key of a term's home, falling back to the term's ``id`` if any key column is missing."""
    key = concat_ws(
        "|",
        *(days_since_anchor(col(column)) for column in _HOME_DATE_COLUMNS),
        "censusTract"
    )
    return when(
        has_text("censusTract") & all_not_null(*_HOME_DATE_COLUMNS), key
    ).otherwise(col("id").cast("string"))


def _find_home_links(terms: DataFrame) -> DataFrame:
    """Return the distinct (``home``, ``handover``) pairs for renewals that link multiple homes.

    ``handover`` identifies a renewal by the minimum id among its starting terms.
    """
    valid = terms.filter(has_text("reportedZipCode") & all_not_null(*_BUILDING_KEYS))
    events = valid.selectExpr(
        "id", "home", *_BUILDING_KEYS, _UNPIVOT_TERM_DATES
    ).filter(all_not_null("day"))
    # Most renewals involve a single home. Comparing hashes filters those out without sorting the home keys.
    has_multiple_homes = F.min(xxhash64("home")) != F.max(xxhash64("home"))
    renewals = events.groupBy(*_RENEWAL_LINK_KEYS).agg(
        (bool_or("starts") & ~bool_and("starts") & has_multiple_homes).alias(
            "links_homes"
        ),
        F.min(when(col("starts"), col("id"))).alias("handover"),
    )
    linking_renewals = broadcast_if_small(
        renewals.filter("links_homes").drop("links_homes")
    )
    return reliable_checkpoint(
        events.join(linking_renewals, _RENEWAL_LINK_KEYS)
        .select("home", "handover")
        .distinct()
    )


def _find_connected_homes(links: DataFrame) -> DataFrame:
    """Label each linked ``home`` with its connected component id, ``chain``, which never collides with a home key."""
    home_nodes = links.groupBy("home").agg(F.min("handover").alias("node"))
    edges = lookup_join(links, home_nodes, ["home"]).select(
        col("node").alias("a"), col("handover").alias("b")
    )
    labelled = lookup_join(home_nodes, connected_components(edges), ["node"], "left")
    return labelled.select(
        "home", concat(coalesce("component", "node"), lit("+")).alias("chain")
    )
