"""Jobs that convert published HTML pages into stored tables. Pages come from ``read_pages`` or from a table."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from floodrate.functions.cells import LABELS
from floodrate.functions.text import decode_utf8
from floodrate.plans.pages.dictionaries import field_definitions
from floodrate.plans.pages.outputs import write_layout_tables, write_page_files
from floodrate.plans.pages.tables import is_page, page_status, extract_typed_tables
from floodrate.sources.folders import list_files, with_content
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_csv, write_parquet


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the HTML pages in a folder, non-recursively, as (``source``, ``html``)."""
    return _decode_pages(list_files(spark, input_dir, recursive=False))


def read_page_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Like ``read_pages``, but also list the folder's other files, which are not read and have empty ``html``."""
    files = list_files(spark, input_dir, recursive=False)
    return _decode_pages(files).union(
        files.filter(~is_page(col("filename"))).select("filename", lit(""))
    )


def convert_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    infer_types: bool = True,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Convert the first table of each page in a folder to typed Parquet and CSV, written to ``input_dir`` by default.

    Subfolders are not read. A missing folder is an error; an empty one is not. Returns the conversion report.
    """
    return convert_pages(
        read_pages(spark, input_dir), output_dir or input_dir, infer_types, labels
    )


def convert_pages(
    pages: DataFrame,
    output_dir: str,
    infer_types: bool = True,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Write NAME.parquet and NAME.csv for each page NAME.html, overwriting existing files.

    A failed page does not stop the others. Writes each page's status to ``conversion_report`` and returns the report.
    """
    report = write_page_files(
        extract_typed_tables(pages, infer_types), output_dir, labels
    )
    return write_parquet(report, join_path(output_dir, "conversion_report"))


def publish_field_definitions(pages: DataFrame, output_dir: str) -> DataFrame:
    """Combine the published data dictionaries into one machine-readable table of field definitions.

    Writes ``field_definitions`` and ``field_definitions_csv``, overwriting existing output, and returns the former.
    """
    definitions = write_parquet(
        field_definitions(pages), join_path(output_dir, "field_definitions")
    )
    write_csv(definitions, join_path(output_dir, "field_definitions_csv"))
    return definitions


def check_pages(page_folder: DataFrame, output_dir: str) -> DataFrame:
    """Report each file's conversion status and table shape.

    Writes and returns ``page_status``. Unconvertible pages are also written to ``rejected_pages`` with the reason.
    """
    statuses = write_parquet(
        page_status(page_folder), join_path(output_dir, "page_status")
    )
    rejected = statuses.filter(col("reason").isNotNull()).select(
        "source", "status", "reason"
    )
    write_parquet(rejected, join_path(output_dir, "rejected_pages"))
    return statuses


def combine_by_layout(pages: DataFrame, output_dir: str) -> DataFrame:
    """Combine the pages whose tables have the same column names and types into one table per layout.

    Tables are written to a run-specific folder under ``layout_tables``. The ``layouts`` index, which records each
    layout's ``path``, is overwritten only after all tables are complete. Returns the index.
    """
    written_pages = write_layout_tables(
        extract_typed_tables(pages),
        join_path(output_dir, "layout_tables", uuid.uuid4().hex),
    )
    layouts = written_pages.groupBy("path", "headers", "column_types").agg(
        F.min("source").alias("first_source"),
        count("*").alias("page_count"),
        F.sum("data_rows").alias("data_rows"),
    )
    index = layouts.select(
        "first_source", "headers", "column_types", "page_count", "data_rows", "path"
    )
    return write_parquet(index, join_path(output_dir, "layouts"))


def _decode_pages(files: DataFrame) -> DataFrame:
    pages = with_content(files.drop("modified_at").filter(is_page(col("filename"))))
    return pages.select(
        col("filename").alias("source"), decode_utf8(col("content")).alias("html")
    )
