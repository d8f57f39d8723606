"""Batch jobs that publish cost changes and their histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floodrate.operators.histogram import DEFAULT_BINS
from floodrate.plans.changes.distribution import change_histograms
from floodrate.plans.changes.figures import render_histograms
from floodrate.plans.changes.pairing import Pairing
from floodrate.plans.changes.redrawn import redrawn_pairs
from floodrate.plans.changes.terms import (
    BASE_YEAR,
    LATER_YEARS,
    STATE_YEAR,
    in_years,
    renewal_terms,
)
from floodrate.plans.cohorts import DEFAULT_STATE, RENEWAL_COLUMNS
from floodrate.plans.records.linkage import MOVE_COLUMNS, infer_tract_moves
from floodrate.sources.folders import write_files
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_parquet, write_partitioned_without_shuffle
from floodrate.sources.tables import read_policies


def publish_national_histograms(
    spark: SparkSession,
    policies_path: str,
    output_dir: str,
    states: Sequence[str] | None = None,
    years: Sequence[int] = LATER_YEARS,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Publish histograms of cost changes from the base year to later policy years, for multiple states in one run.

    Writes ``change_histograms`` partitioned by state and year. If ``states`` is given, only their partitions for
    ``years`` are overwritten; otherwise the whole table is. Returns the bins written by this run.
    """
    terms = renewal_terms(read_policies(spark, policies_path, RENEWAL_COLUMNS), states)
    if states is not None:
        # Terms from other years are only needed to discover which states exist.
        terms = terms.filter(in_years([BASE_YEAR, *years]))
    histograms = change_histograms(Pairing(terms, years), states or (), bins)
    path = join_path(output_dir, "change_histograms")
    repartitioned = histograms.repartition(
        spark.sparkContext.defaultParallelism, *STATE_YEAR
    )
    stored = write_partitioned_without_shuffle(
        repartitioned, path, *STATE_YEAR, keep_other_folders=states is not None
    )
    if states is None:
        return stored
    return stored.filter(
        col("propertyState").isin(list(states)) & col("policy_year").isin(list(years))
    )


def publish_state_histograms(
    spark: SparkSession,
    policies_path: str,
    output_dir: str,
    state: str = DEFAULT_STATE,
    years: Sequence[int] = LATER_YEARS,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Publish one state's histograms of cost changes from the base year to later policy years.

    Overwrites that state's ``change_histograms`` partitions for ``years`` and returns the written bins.
    """
    return publish_national_histograms(
        spark, policies_path, output_dir, [state], years, bins
    ).drop("propertyState")


def draw_histograms(
    spark: SparkSession,
    policies_path: str,
    output_dir: str,
    states: Sequence[str] | None = None,
    years: Sequence[int] = LATER_YEARS,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Publish the cost change histograms and an SVG figure for each.

    Writes ``change_histograms`` and ``figures/STATE_year_N.svg``, overwriting previous versions. Returns the figures.
    """
    figures = render_histograms(
        publish_national_histograms(
            spark, policies_path, output_dir, states, years, bins
        )
    )
    write_files(
        figures.withColumnRenamed("svg", "content"), join_path(output_dir, "figures")
    )
    return figures


def publish_redrawn_pairs(
    spark: SparkSession,
    policies_path: str,
    output_dir: str,
    years: Sequence[int] = LATER_YEARS,
) -> DataFrame:
    """Infer the census tract crosswalk and recover the cost changes of homes whose tract was redrawn.

    Overwrites ``tract_crosswalk`` and ``redrawn_pairs``, and returns the written pairs.
    """
    policies = read_policies(
        spark, policies_path, [*RENEWAL_COLUMNS, *MOVE_COLUMNS, "id"]
    )
    crosswalk = write_parquet(
        infer_tract_moves(policies), join_path(output_dir, "tract_crosswalk")
    )
    return write_parquet(
        redrawn_pairs(renewal_terms(policies), crosswalk, years),
        join_path(output_dir, "redrawn_pairs"),
    )
