"""Geographic analyses of cost changes. Functions take the output of ``terms.renewal_terms`` or a ``Pairing`` of it."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    least,
    min_by,
    row_number,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from floodrate.operators.components import connected_components
from floodrate.operators.joins import lookup_join
from floodrate.plans.changes.pairing import Pairing, mean_ratio, pair_count
from floodrate.plans.changes.terms import LATER_YEARS
from floodrate.plans.cohorts import all_not_null
from floodrate.plans.rates.summary import TRACT_ZONE_KEYS
from floodrate.workspace import reliable_checkpoint

STATE_TRACT = ["propertyState", "censusTract"]

# Compare means at this precision so that floating-point summation order cannot affect the results.
SIGNIFICANT_DECIMALS = 9

COORDINATE_COLUMNS = ["latitude", "longitude"]
CELL_DEGREES = Decimal("0.1")
# Larger than the grid width, so row-major cell ids never make distant cells appear adjacent.
_CELLS_PER_ROW = 100_000


def tract_trajectories(pairing: Pairing) -> DataFrame:
    """Return each tract's pair count and mean ratio, pivoted by later year."""

    def sum_for_year(column_name: str, year: int) -> Column:
        return F.sum(when(col("policy_year") == year, col(column_name)))

    years = pairing.years
    return (
        pairing.runs()
        .groupBy(*STATE_TRACT)
        .agg(
            *(
                zeroifnull(sum_for_year("pair_count", year)).alias(f"pairs_year_{year}")
                for year in years
            ),
            *(
                (
                    sum_for_year("ratio_sum", year) / sum_for_year("pair_count", year)
                ).alias(f"ratio_year_{year}")
                for year in years
            ),
        )
    )


def steepest_tracts(pairing: Pairing, top_n: int = 10, min_pairs: int = 5) -> DataFrame:
    """Return each state's ``top_n`` tracts by final-year mean ratio, among those with at least ``min_pairs`` pairs."""
    final_year_runs = pairing.runs().filter(col("policy_year") == pairing.years[-1])
    tracts = final_year_runs.groupBy(*STATE_TRACT).agg(pair_count(), mean_ratio())
    rounded_ratio = F.round("mean_ratio", SIGNIFICANT_DECIMALS)
    rank = row_number().over(
        Window.partitionBy("propertyState").orderBy(rounded_ratio.desc(), "censusTract")
    )
    ranked = tracts.filter(col("pair_count") >= min_pairs).select(
        "propertyState",
        rank.alias("tract_rank"),
        "censusTract",
        "pair_count",
        "mean_ratio",
    )
    return ranked.filter(col("tract_rank") <= top_n)


def rate_change_correlation(
    terms: DataFrame, tract_means: DataFrame, years: Sequence[int] = LATER_YEARS
) -> DataFrame:
    """Correlate the mean ratio with the legacy mean building rate across tract-zone groups, per later year.

    Groups are weighted equally. Correlation and slope are null if either variable is constant.
    """
    groups = (
        Pairing(terms, years, ["FloodZoneType"])
        .runs()
        .groupBy("policy_year", *TRACT_ZONE_KEYS)
        .agg(mean_ratio())
    )
    x = col("AverageBasicBuildingRate")
    y = when(x.isNotNull(), col("mean_ratio"))
    both_vary = (
        F.round(
            least(F.max(x) - F.min(x), F.max(y) - F.min(y)), SIGNIFICANT_DECIMALS + 3
        )
        > 0
    )
    covariance = when(both_vary, covar_pop(x, y))
    return (
        groups.join(tract_means, TRACT_ZONE_KEYS, "left")
        .groupBy("policy_year")
        .agg(
            count(x).alias("matched_groups"),
            count_if(x.isNull()).alias("unmatched_groups"),
            avg(x).alias("mean_rate"),
            avg(y).alias("mean_ratio"),
            try_divide(covariance, stddev_pop(x) * stddev_pop(y)).alias("correlation"),
            try_divide(covariance, var_pop(x)).alias("slope"),
        )
    )


def find_hotspot_regions(
    terms: DataFrame, year: int = 3, increase_factor: Fraction = Fraction(7, 5)
) -> DataFrame:
    """Return hotspot grid cells, each labelled with its contiguous region (connected component).

    A hotspot cell has at least two pairs, of which at least half cost more than ``increase_factor`` times their base
    cost in ``year``. Cells are adjacent if they share an edge or a corner. A region is identified by its southernmost,
    then westernmost cell.
    """
    grid_row, grid_column = (
        F.round(col(name) / CELL_DEGREES).cast("long") for name in COORDINATE_COLUMNS
    )
    cells = reliable_checkpoint(
        _find_hotspot_cells(terms, year, increase_factor).withColumn(
            "node", grid_row * _CELLS_PER_ROW + grid_column
        )
    )
    labelled = cells.join(
        connected_components(_build_adjacency_edges(cells)), "node", "left"
    )
    cells_with_region = labelled.withColumn("region", coalesce("component", "node"))
    regions = cells_with_region.groupBy("region").agg(
        *(min_by(name, "node").alias(f"region_{name}") for name in COORDINATE_COLUMNS),
        count("*").alias("region_cells"),
    )
    return lookup_join(cells_with_region, regions, ["region"]).select(
        *COORDINATE_COLUMNS, "pair_count", *regions.drop("region").columns
    )


def _find_hotspot_cells(
    terms: DataFrame, year: int, increase_factor: Fraction
) -> DataFrame:
    base_cost = col("base_cost").cast("double")
    pairing = Pairing(terms.filter(col("policyCost") > 0), [year], COORDINATE_COLUMNS)
    runs = pairing.runs(cuts=array(base_cost * float(increase_factor))).filter(
        all_not_null(*COORDINATE_COLUMNS)
    )
    exceeds_threshold = (
        col("later_cost") * increase_factor.denominator
        > base_cost * increase_factor.numerator
    )
    cells = runs.groupBy(*COORDINATE_COLUMNS).agg(
        pair_count(),
        F.sum(when(exceeds_threshold, col("pair_count"))).alias("steep_count"),
    )
    return cells.filter("pair_count >= 2 and 2 * steep_count >= pair_count").drop(
        "steep_count"
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges between adjacent cells. Checking only the E, NW, N and NE neighbours emits each edge exactly once."""
    offsets = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    neighbours = array(*(col("node") + offset for offset in offsets))
    candidates = cells.select(col("node").alias("a"), explode(neighbours).alias("b"))
    return candidates.join(cells.select(col("node").alias("b")), "b", "left_semi")
