"""Per-key analyses across policy years. Functions take the output of ``terms.renewal_terms``.

Each analysis first pivots a key's terms into one row with aggregates for each year. This takes one shuffle and no
join, and is unaffected by key skew.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    posexplode,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from floodrate.functions.costs import cap_ratio, capped_ratio
from floodrate.functions.dates import STUDY_START
from floodrate.functions.rates import safe_mean
from floodrate.operators.least_squares import (
    solve_normal_equations,
    sum_symmetric_matrix,
)
from floodrate.operators.ranking import exact_percentiles, value_counts
from floodrate.plans.changes.terms import (
    BASE_YEAR,
    KEY,
    LATER_YEARS,
    STATE_YEAR,
    in_years,
    renewal_terms,
)
from floodrate.plans.records.quality import deduplicate_records
from floodrate.workspace import reliable_checkpoint

LAST_YEAR = LATER_YEARS[-1]

# Builds named aggregates over a key's terms in one year. Its argument masks a column to null for all other years.
YearAggregates = Callable[[Callable[[Column], Column]], dict[str, Column]]


def key_years(
    terms: DataFrame, aggregates: YearAggregates, last_year: int
) -> DataFrame:
    """Return one row per key with a ``years`` array, whose element n holds the ``aggregates`` for policy year n."""

    def build_year_struct(year: int) -> Column:
        agg_exprs = aggregates(lambda column: when(col("policy_year") == year, column))
        return struct(*(expr.alias(name) for name, expr in agg_exprs.items()))

    years = range(BASE_YEAR, last_year + 1)
    return (
        terms.filter(in_years(years))
        .groupBy(*KEY)
        .agg(array(*map(build_year_struct, years)).alias("years"))
    )


def aggregate_by_later_year(
    terms: DataFrame, aggregates: YearAggregates, last_year: int
) -> DataFrame:
    """Return one row per key and later ``policy_year``, with its aggregates in ``later`` and year 0's in ``base``."""
    by_key = key_years(terms, aggregates, last_year).withColumn(
        "base", col("years")[BASE_YEAR]
    )
    exploded = by_key.select(
        "*", posexplode_outer("years").alias("policy_year", "later")
    )
    return exploded.filter(col("policy_year") > BASE_YEAR)


def term_count(in_year: Callable[[Column], Column]) -> dict[str, Column]:
    """Count a key's ``terms`` in one year. Implements ``YearAggregates``."""
    return {"terms": count(in_year(lit(1)))}


def mean_cost(in_year: Callable[[Column], Column]) -> dict[str, Column]:
    """Compute a key's mean ``cost`` in one year, or null if it has no terms. Implements ``YearAggregates``."""
    cost = in_year(col("policyCost"))
    return {"cost": safe_mean(F.sum(cost), count(cost))}


def key_fanout(terms: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Summarize join key fan-out and the resulting pair counts per state and later year."""
    base_count = col("base.terms")
    later_count = col("later.terms")
    return (
        aggregate_by_later_year(terms, term_count, last_year)
        .filter((base_count > 0) & (later_count > 0))
        .groupBy(*STATE_YEAR)
        .agg(
            count("*").alias("matched_keys"),
            count_if(base_count * later_count == 1).alias("one_to_one_keys"),
            F.sum(base_count * later_count).alias("pair_count"),
            F.max(base_count * later_count).alias("max_key_pairs"),
            F.sum(base_count * later_count - least(base_count, later_count)).alias(
                "surplus_pairs"
            ),
        )
    )


def _unambiguous_pairs(
    terms: DataFrame, columns: Sequence[str], last_year: int
) -> DataFrame:
    def build_aggregates(in_year: Callable[[Column], Column]) -> dict[str, Column]:
        return term_count(in_year) | {
            name: F.min(in_year(col(name))) for name in columns
        }

    return aggregate_by_later_year(terms, build_aggregates, last_year).filter(
        "base.terms = 1 and later.terms = 1"
    )


def zone_transitions(terms: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Count flood zone transitions from the base year to each later year, for keys with exactly one term in both."""
    pairs = _unambiguous_pairs(terms, ["FloodZoneType"], last_year)
    zones = col("base.FloodZoneType").alias("from_zone"), col(
        "later.FloodZoneType"
    ).alias("to_zone")
    transitions = pairs.groupBy("policy_year", *zones).agg(
        count("*").alias("key_count")
    )
    from_zone_total = F.sum("key_count").over(
        Window.partitionBy("policy_year", "from_zone")
    )
    return transitions.withColumn("share", col("key_count") / from_zone_total)


def one_to_one_changes(policies: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Compute cost changes for one-to-one matches among deduplicated policies sold before the study start."""
    terms = renewal_terms(deduplicate_records(policies), sold_before=STUDY_START)
    base_cost = col("base.policyCost")
    later_cost = col("later.policyCost")
    return (
        _unambiguous_pairs(terms, ["id", "policyCost"], last_year)
        .filter((base_cost > 0) & (later_cost > 0))
        .select(
            col("base.id").alias("base_id"),
            "policy_year",
            col("later.id").alias("later_id"),
            "propertyState",
            "censusTract",
            base_cost.alias("base_cost"),
            later_cost.alias("later_cost"),
            capped_ratio(base_cost, later_cost).alias("ratio"),
        )
    )


def yearly_growth(terms: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Compute the mean, median and p90 of year-over-year growth in each key's mean cost, per state and later year."""
    yearly_costs = aggregate_by_later_year(
        terms.filter(col("policyCost") > 0), mean_cost, last_year
    )
    growth = cap_ratio(
        col("later.cost") / col("years")[col("policy_year") - 1]["cost"] - 1
    )
    counts = reliable_checkpoint(
        value_counts(yearly_costs.withColumn("growth", growth), STATE_YEAR, "growth")
    )
    means = counts.groupBy(*STATE_YEAR).agg(
        F.sum("count").alias("key_count"),
        (F.sum(col("growth") * col("count")) / F.sum("count")).alias("mean_growth"),
    )
    percentiles = exact_percentiles(
        counts,
        STATE_YEAR,
        "growth",
        {"p50_growth": 0.5, "p90_growth": 0.9},
        weight="count",
    )
    return means.join(percentiles.drop("total"), STATE_YEAR)


def cost_index(terms: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Compute a like-for-like cost index per state by regressing log cost on key and year fixed effects.

    Demeaning within each key removes the key effects exactly, leaving one small linear system per state. The index is
    100 in the base year, and null for a year that is not connected to the base year through a chain of shared keys.
    """
    cost = col("policyCost")
    by_key = key_years(
        terms.filter(cost > 0),
        lambda in_year: {"level": avg(in_year(log(cost)))},
        last_year,
    )
    years = range(last_year + 1)
    log_costs = [col("years")[year]["level"] for year in years]
    observed = [log_cost.isNotNull().cast("int") for log_cost in log_costs]
    by_key = by_key.withColumns(
        {"size": sum(observed), "level_sum": sum(map(zeroifnull, log_costs))}
    ).filter("size > 1")

    # Scale by the LCM of all possible year counts so the matrix is integer-valued and rounding cannot affect its rank.
    scale = math.lcm(*range(1, last_year + 2))
    year_weight = scale / col("size")
    gram = sum_symmetric_matrix(
        last_year,
        lambda i, j: observed[i + 1]
        * observed[j + 1]
        * (scale * (i == j) - year_weight),
    )
    moments = array(
        *(
            F.sum(zeroifnull(log_cost * scale - col("level_sum") * year_weight))
            for log_cost in log_costs[1:]
        )
    )
    state_fits = by_key.groupBy("propertyState").agg(
        array(*map(F.sum, observed)).alias("key_count"),
        array_prepend(solve_normal_equations(gram, moments), 0.0).alias("effect"),
    )
    by_year = posexplode(arrays_zip("key_count", "effect")).alias("policy_year", "year")
    exploded = state_fits.select("propertyState", by_year)
    index = (exp("year.effect") * 100).alias("cost_index")
    return exploded.filter("year.key_count > 0").select(
        *STATE_YEAR, "year.key_count", index
    )
