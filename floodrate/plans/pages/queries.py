"""Table extraction queries over the ``html_pages`` table of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.pages import dictionaries, jobs, outputs, recovery, tables
from floodrate.sources.tables import read_table
from floodrate.workspace import new_scratch_path


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "html_pages")


def convert_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page's table as typed Parquet and CSV, and return the written tables with one row per cell."""
    output_dir = new_scratch_path(spark, "page-tables")
    report = jobs.convert_pages(_read_pages(spark, data_dir), output_dir)
    return tables.explode_typed_cells(outputs.read_page_files(report, output_dir))


def refresh_field_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the field definitions of all data dictionaries as one table, and return the stored table."""
    return jobs.publish_field_definitions(
        _read_pages(spark, data_dir), new_scratch_path(spark, "dictionaries")
    )


def dictionary_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields added, removed or redefined between successive versions of each data dictionary."""
    return dictionaries.diff_dictionary_versions(_read_pages(spark, data_dir))


def html_table_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first table of each page as a rectangular grid of raw cell text, with spans expanded."""
    return tables.explode_grid_cells(
        tables.extract_first_tables(_read_pages(spark, data_dir))
    )


def html_column_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flat, unique column names for each table, handling multi-level, missing and duplicate headers."""
    return tables.get_column_headers(
        tables.extract_first_tables(_read_pages(spark, data_dir))
    )


def html_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred column types for each table."""
    return tables.column_types(
        tables.extract_first_tables(_read_pages(spark, data_dir))
    )


def html_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the responsive-layout labels stripped from each column, to reveal real text removed by mistake."""
    return tables.count_stripped_labels(
        tables.extract_first_tables(_read_pages(spark, data_dir))
    )


def html_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's conversion status and table shape. Failed pages are written to a reject table."""
    return jobs.check_pages(
        _read_pages(spark, data_dir), new_scratch_path(spark, "page-status")
    ).drop("reason")


def html_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine pages into one stored table per schema, and return the layouts."""
    return jobs.combine_by_layout(
        _read_pages(spark, data_dir), new_scratch_path(spark, "layouts")
    ).drop("path")


def recover_malformed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each page's rows, even from badly malformed HTML, and return them with the repairs applied."""
    return recovery.recover_rows(_read_pages(spark, data_dir))
