"""Queries that run the models on the ``policies`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.cohorts import rating_cohort
from floodrate.plans.models import effects, jobs
from floodrate.sources.tables import read_table, table_path
from floodrate.workspace import new_scratch_path


def policy_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict costs for held-out terms under the new rating method, and write them with an error report."""
    return jobs.model_costs(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "cost-model")
    )


def renewal_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lapse probabilities for held-out terms, and write them with the area under the ROC curve."""
    return jobs.model_lapses(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "lapse-model")
    )


def impute_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the rating cohort's missing building rates, and write all rates with the test error."""
    return jobs.impute_rates(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "imputation")
    )


def tract_rate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tract-zone pairs into five segments by rate profile, and write them with their centroids and sizes."""
    return jobs.segment_tracts(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "segments")
    )


def tract_and_zone_rate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth building rates with tract and zone fixed effects, which stabilizes estimates for small groups."""
    return effects.fit_rate_effects(
        rating_cohort(read_table(spark, data_dir, "policies"))
    )
