"""Jobs that fit a model and write its results and a summary report, overwriting previous output."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.cohorts import RATING_COLUMNS, rating_cohort
from floodrate.plans.models import predictions
from floodrate.plans.models.fitting import area_under_roc
from floodrate.plans.models.segments import cluster_tract_rates
from floodrate.plans.rates.summary import compute_tract_means
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_parquet
from floodrate.sources.tables import read_policies


def model_costs(spark: SparkSession, policies_path: str, output_dir: str) -> DataFrame:
    """Predict policy cost under the new rating method from building, coverage and location features.

    Writes and returns ``cost_predictions`` for the held-out terms; ``cost_errors`` compares them with a baseline.
    """
    policies = read_policies(spark, policies_path)
    written = write_parquet(
        predictions.predict_costs(policies), join_path(output_dir, "cost_predictions")
    )
    write_parquet(
        predictions.cost_errors(policies, written), join_path(output_dir, "cost_errors")
    )
    return written


def model_lapses(spark: SparkSession, policies_path: str, output_dir: str) -> DataFrame:
    """Predict which policies will not be renewed.

    Writes and returns ``lapse_predictions`` for the held-out terms; ``lapse_auc`` has their area under the ROC curve.
    """
    predicted = predictions.predict_lapses(read_policies(spark, policies_path))
    written = write_parquet(predicted, join_path(output_dir, "lapse_predictions"))
    write_parquet(
        area_under_roc(written, "lapsed", "lapse_probability"),
        join_path(output_dir, "lapse_auc"),
    )
    return written


def impute_rates(spark: SparkSession, policies_path: str, output_dir: str) -> DataFrame:
    """Impute the building rates that are missing after cleaning.

    Writes and returns ``imputed_rates``; ``imputation_errors`` has the model and baseline test errors.
    """
    imputed = predictions.impute_building_rates(
        rating_cohort(read_policies(spark, policies_path))
    )
    written = write_parquet(imputed, join_path(output_dir, "imputed_rates"))
    write_parquet(
        predictions.imputation_errors(written),
        join_path(output_dir, "imputation_errors"),
    )
    return written


def segment_tracts(
    spark: SparkSession, policies_path: str, output_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster tract and flood zone pairs into segments with similar rate profiles.

    Writes and returns ``tract_segments``; ``segment_centres`` has each segment's centroid and size.
    """
    means = compute_tract_means(
        rating_cohort(read_policies(spark, policies_path, RATING_COLUMNS))
    )
    assignments, centroids = cluster_tract_rates(means, clusters)
    write_parquet(centroids, join_path(output_dir, "segment_centres"))
    return write_parquet(assignments, join_path(output_dir, "tract_segments"))
