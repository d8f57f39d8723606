"""CSV field parsing and type validation against the publisher's data dictionary."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Maps data dictionary types to Spark types. Any other type is treated as a string.
FIELD_TYPES = {
    "integer": "int",
    "bigint": "bigint",
    "decimal": "double",
    "date": "date",
    "boolean": "boolean",
}

# Accepted format for each field type. Spark's casts alone would also accept padded and abbreviated values.
_TYPE_PATTERNS = {
    "integer": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "true|false",
}

_INSIDE_QUOTES = '(?:[^"]++|"")*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. An unclosed quote extends to the end of the line.

    ``from_csv`` is unsuitable because it requires one schema for all rows and does not expose a line's field count.
    """

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)', group)
            for group in (1, 2)
        )
        text = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), text).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_INSIDE_QUOTES}"?)?[^,]*)')
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_field(field: Column, field_type: str) -> Column:
    """Parse a field as the given data dictionary type, returning null if it is empty or invalid."""
    if field_type not in FIELD_TYPES:
        return when(field != "", field)
    return when(
        field.rlike(rf"\A(?:{_TYPE_PATTERNS[field_type]})\z"),
        field.try_cast(FIELD_TYPES[field_type]),
    )


def is_invalid(field: Column, field_type: Column) -> Column:
    """Check whether a non-empty field fails to parse as the data dictionary type in the ``field_type`` column."""
    parse_failures = (
        when(field_type == name, parse_field(field, name).isNull())
        for name in FIELD_TYPES
    )
    return (field != "") & coalesce(*parse_failures, lit(False))
