"""The job that publishes the tract rate summary."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.cohorts import RATING_COLUMNS, rating_cohort
from floodrate.plans.rates.summary import compute_means_and_counts
from floodrate.sources.sinks import write_tables
from floodrate.sources.tables import read_policies


def publish_tract_summary(
    spark: SparkSession, policies_path: str, output_dir: str
) -> DataFrame:
    """Publish the mean building and contents rates of each census tract and flood zone.

    Writes ``tract_summary``, plus ``monthly_counts`` and ``subsidy_counts`` to show gaps in the input, overwriting
    existing output. Returns the summary as written.
    """
    cohort = rating_cohort(read_policies(spark, policies_path, RATING_COLUMNS))
    means, monthly_counts, subsidy_counts = compute_means_and_counts(cohort)
    written = write_tables(
        output_dir,
        tract_summary=means,
        monthly_counts=monthly_counts,
        subsidy_counts=subsidy_counts,
    )
    return written["tract_summary"]
