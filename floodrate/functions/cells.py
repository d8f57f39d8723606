"""Type inference and cleaning for table cells: null markers, numbers, booleans and column label prefixes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

# Cell values that are treated as null.
NULL_TEXTS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
BOOLEAN_TEXTS = ("True", "TRUE", "true", "False", "FALSE", "false")

# Column labels that the publisher's small-screen layout repeats at the start of each cell.
LABELS = ("Name", "Title", "Type", "Description", "Is Searchable")

COLUMN_TYPES = ("string", "bigint", "double", "boolean")

_DIGITS = "(?:[0-9],?)++"
_INTEGER_PATTERN = rf"\A[+-]?{_DIGITS}\z"
_NUMBER_PATTERN = (
    rf"\A[+-]?(?:{_DIGITS}(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_null_text(cell: Column) -> Column:
    """Check whether the cell is a null marker."""
    return cell.isin(*NULL_TEXTS)


def is_number(cell: Column) -> Column:
    """Check whether the cell is numeric, with optional sign, thousands separators, fraction and exponent."""
    return cell.rlike(_NUMBER_PATTERN)


def extract_label(cell: Column, labels: Sequence[str] = LABELS) -> Column:
    """Return the cell's label prefix with whitespace normalized, or '' if there is none."""
    return regexp_replace(
        regexp_extract(cell, _label_pattern(labels), 1), f"{_SPACE}+", " "
    )


def strip_label(cell: Column, labels: Sequence[str] = LABELS) -> Column:
    """Strip one label prefix from an already trimmed cell. A label on its own is kept, since it is the value."""
    return regexp_replace(cell, _label_pattern(labels), "")


def column_type(cells: Column) -> Column:
    """Infer the narrowest of ``COLUMN_TYPES`` for an array of cells. Integers with missing values widen to double."""

    def is_bigint(cell: Column) -> Column:
        return (
            cell.rlike(_INTEGER_PATTERN)
            & _remove_commas(cell).try_cast("bigint").isNotNull()
        )

    return (
        when(size(cells) == 0, "string")
        .when(forall(cells, is_bigint), "bigint")
        .when(
            forall(cells, lambda cell: is_null_text(cell) | is_number(cell)), "double"
        )
        .when(
            forall(cells, lambda cell: cell.isin(*NULL_TEXTS, *BOOLEAN_TEXTS)),
            "boolean",
        )
        .otherwise("string")
    )


def clean_cells(cells: Column, labels: Sequence[str] = LABELS) -> Column:
    """Prepare an array of cells for casting: map null markers to null and strip thousands separators and labels."""

    def clean_cell(cell: Column) -> Column:
        text = when(is_number(cell), _remove_commas(cell)).otherwise(
            strip_label(cell, labels)
        )
        return when(~is_null_text(cell), text)

    return transform(cells, clean_cell)


def _remove_commas(cell: Column) -> Column:
    return replace(cell, lit(","))


def _label_pattern(labels: Sequence[str]) -> str:
    alternatives = "|".join(
        f"{_SPACE}+".join(rf"\Q{word}\E" for word in label.split()) for label in labels
    )
    return rf"\A({alternatives}){_SPACE}+"
