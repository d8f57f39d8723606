"""Parse the publisher's data dictionaries into one table of field definitions, and diff their versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    min_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from floodrate.functions.arrays import let
from floodrate.functions.cells import is_null_text, strip_label
from floodrate.operators.sequences import with_lag_lead
from floodrate.plans.pages.tables import data_texts, extract_first_tables, with_headers
from floodrate.workspace import reliable_checkpoint

# Maps each attribute of a field definition to its source column header.
DEFINITION_HEADERS = {
    "field_name": "Name",
    "title": "Title",
    "field_type": "Type",
    "description": "Description",
    "is_searchable": "Is Searchable",
}

_VERSIONED_SOURCE_PATTERN = r"(?s)\A(.+)\.v([1-9][0-9]{0,8})\.html\z"


def field_definitions(pages: DataFrame) -> DataFrame:
    """Return one row per data row of each page whose table has Name and Type headers. Values remain strings."""
    definitions = _with_column_positions(pages).select(
        "source", posexplode(_parse_definitions()).alias("row_index", "definition")
    )
    return definitions.select("source", "row_index", "definition.*")


def diff_dictionary_versions(pages: DataFrame) -> DataFrame:
    """Return the fields added, removed or changed between successive versions of each ``DATASET.vN.html`` dictionary.

    Versions with no fields are skipped. Duplicate fields on a page are deduplicated by keeping the first row.
    """
    versions = _with_column_positions(
        pages.filter(col("source").rlike(_VERSIONED_SOURCE_PATTERN))
    ).select(
        regexp_extract("source", _VERSIONED_SOURCE_PATTERN, 1).alias("dataset"),
        regexp_extract("source", _VERSIONED_SOURCE_PATTERN, 2)
        .cast("int")
        .alias("version"),
        F.filter(
            _parse_definitions(),
            lambda definition: definition["field_name"].isNotNull(),
        ).alias("fields"),
    )
    non_empty = reliable_checkpoint(versions).filter("size(fields) > 0")
    with_previous = with_lag_lead(
        non_empty, ["dataset"], ["version"], struct("version", "fields")
    )
    exploded = with_previous.filter("previous is not null").select(
        "dataset",
        "version",
        col("previous.version").alias("previous_version"),
        size("previous.fields").alias("old_rows"),
        posexplode(concat("previous.fields", "fields")).alias("row", "definition"),
    )

    def first_definition(condition: Column) -> Column:
        return min_by("definition", when(condition, col("row")))

    is_old = col("row") < col("old_rows")
    fields = exploded.groupBy(
        "dataset", "version", "definition.field_name", "previous_version"
    ).agg(first_definition(is_old).alias("old"), first_definition(~is_old).alias("new"))
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    diff_columns = {
        "change": change,
        "old_type": col("old.field_type"),
        "new_type": col("new.field_type"),
    }
    return fields.filter("not old <=> new").withColumns(diff_columns).drop("old", "new")


def _with_column_positions(pages: DataFrame) -> DataFrame:
    """Add the 0-based position of each ``DEFINITION_HEADERS`` column in the page's table, or -1 if it is missing."""
    positions = {
        name: array_position("headers", header) - 1
        for name, header in DEFINITION_HEADERS.items()
    }
    return with_headers(extract_first_tables(pages)).withColumns(positions)


def _parse_definitions() -> Column:
    """Parse a page's data rows into an array of field definitions, empty if the page is not a data dictionary."""

    def clean_cell(cell: Column) -> Column:
        return when(~is_null_text(cell), strip_label(cell))

    def extract_column_values(name: str) -> Column:
        band = get(
            F.filter(
                "bands", lambda band: col(name).between(band["left"], band["right"] - 1)
            ),
            0,
        )
        return coalesce(transform(let(band, data_texts), clean_cell), array()).alias(
            name
        )

    definitions = arrays_zip(*map(extract_column_values, DEFINITION_HEADERS))
    return when(expr("field_name >= 0 AND field_type >= 0"), definitions).otherwise(
        array()
    )
