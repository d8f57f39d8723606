"""Parquet and CSV sinks. Each writer overwrites existing output and returns a DataFrame that reads it back."""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floodrate.operators.parallel import run_concurrently
from floodrate.sources.paths import join_path

# Standard CSV: quotes are doubled, backslashes are literal, whitespace is preserved, and null is an empty field.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
CSV_ROWS_PER_FILE = 1_000_000

# Spark reads this partition value back as null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write an unpartitioned Parquet table."""
    return write_partitioned_without_shuffle(table, path)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several Parquet tables concurrently, each under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        functools.partial(write_parquet, table, join_path(output_dir, name))
        for name, table in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_partitioned_without_shuffle(
    table: DataFrame, path: str, *partition_cols: str, keep_other_folders: bool = False
) -> DataFrame:
    """Write Parquet partitioned by ``partition_cols`` without a shuffle. Best for a small number of partitions.

    Partition values must not be null or empty. ``keep_other_folders`` enables dynamic partition overwrite, which
    replaces only the partitions present in ``table``.
    """
    writer = table.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols) or None)
    written_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return (
        written_df.fillna(_NULL_PARTITION_VALUE, partition_cols).select(
            *map(quote_identifier, table.columns)
        )
        if partition_cols
        else written_df
    )


def write_partitioned(
    table: DataFrame, path: str, *partition_cols: str, keep_other_folders: bool = False
) -> DataFrame:
    """Rebalance and write Parquet with many partitions. Small ones get one file; large ones are split across tasks."""
    return write_partitioned_without_shuffle(
        table.hint("rebalance", *partition_cols),
        path,
        *partition_cols,
        keep_other_folders=keep_other_folders,
    )


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV with a header in every file. Empty strings read back as null; all other values round-trip."""
    table.write.options(**CSV_FORMAT, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return read_csv(table.sparkSession, path, table.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv``, failing on any record that does not match ``schema``."""
    return spark.read.options(**CSV_FORMAT, multiLine=True, mode="FAILFAST").csv(
        path, schema=schema
    )


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate names with _1, _2, ... to make them case-insensitively unique, as Spark requires."""
    reserved = {name.lower() for name in names}
    suffix_counters = {}
    unique_names = []
    for name in names:
        if suffixes := suffix_counters.get(name.lower()):
            name = next(
                candidate
                for suffix in suffixes
                if (candidate := f"{name}_{suffix}").lower() not in reserved
            )
        reserved.add(name.lower())
        suffix_counters[name.lower()] = itertools.count(1)
        unique_names.append(name)
    return unique_names
