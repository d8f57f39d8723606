"""Readers for Parquet input tables that validate the schema before processing starts."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from floodrate import schemas
from floodrate.sources.paths import join_path

TABLE_SCHEMAS = {
    "policies": schemas.POLICIES,
    "policy_updates": schemas.POLICY_UPDATES,
    "policy_dictionary": schemas.POLICY_DICTIONARY,
    "html_pages": schemas.HTML_PAGES,
    "manifests": schemas.MANIFESTS,
    "remote_files": schemas.REMOTE_FILES,
    "landed_files": schemas.LANDED_FILES,
}


def read_validated_parquet(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read Parquet lazily. Fail fast if a ``required`` column (default: all of ``schema``) is missing or invalid."""
    try:
        return schemas.require_columns(spark.read.parquet(str(path)), schema, required)
    except schemas.SchemaError as error:
        raise schemas.SchemaError(f"{path}: {error}") from None
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No Parquet data at {path}") from None
        raise


def read_policies(
    spark: SparkSession, path: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Read policy records. Columns not listed in ``required`` pass through unchanged."""
    return read_validated_parquet(spark, path, schemas.POLICIES, required)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` in ``data_dir``."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard input table from ``data_dir`` and validate its schema."""
    return read_validated_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
