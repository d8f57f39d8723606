"""National report query over the ``policies`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.report.jobs import publish_report
from floodrate.sources.tables import table_path
from floodrate.workspace import new_scratch_path


def national_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the national report with tables and chart data for every state, and return its overview."""
    return publish_report(
        spark, table_path(data_dir, "policies"), new_scratch_path(spark, "report")
    )
