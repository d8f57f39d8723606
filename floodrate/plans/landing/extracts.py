"""Parse and validate policy extracts: CSV files with a header, one record per line, and columns that vary by file.

Spark's CSV reader applies one header to all files and provides no line numbers, so this module splits the lines and
maps them to their own file's header. Byte order marks and empty lines are ignored. If a header has duplicate column
names, the first occurrence is used.
"""

import functools
import io
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_remove,
    array_sort,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    inline,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, DoubleType

from floodrate.functions.fields import is_invalid, parse_field, split_fields
from floodrate.functions.text import BYTE_ORDER_MARK, decode_utf8
from floodrate.operators.columns import with_columns_evaluated_once
from floodrate.operators.joins import hint_if_small
from floodrate.operators.latest import latest_per_key
from floodrate.operators.parallel import get_shuffle_partition_count
from floodrate.schemas import POLICIES
from floodrate.sources.folders import CHUNK_BYTES, read_file_chunks, with_sizes
from floodrate.sources.sinks import deduplicate_column_names, quote_identifier

EXTRACT_SUFFIX = ".csv"
DELIVERY_ORDER = ["modified_at", "filename", "line_number"]

# Columns that loaded records carry in addition to the data dictionary fields.
METADATA_COLUMNS = [*DELIVERY_ORDER, "reason", "line", "outcome"]

# A file is normally parsed by the task that reads it. Files larger than BLOCK_LINES * _LONG_LINE_BYTES are
# repartitioned in blocks of this many lines so they can be parsed in parallel.
BLOCK_LINES = 1_000
_LONG_LINE_BYTES = 256

# Maps each field name to its data dictionary type.
Fields = Mapping[str, str]


def collect_dictionary_fields(dictionary: DataFrame) -> dict[str, str]:
    """Collect the record schema from a data dictionary as a ``field_name`` to ``field_type`` map, sorted by name."""
    return dict(sorted(dictionary.select("field_name", "field_type").collect()))


def filter_extracts(files: DataFrame) -> DataFrame:
    """Filter a file set to its CSV extracts."""
    return files.filter(col("filename").endswith(EXTRACT_SUFFIX))


def detect_schema_drift(extracts: DataFrame, fields: Fields) -> DataFrame:
    """Compare each distinct header with the dictionary, reporting its files and any unknown or missing columns."""
    if "content" not in extracts.columns:
        extracts = read_file_chunks(extracts, _read_header_record, "content binary")
    first_line = regexp_extract(
        decode_utf8(col("content")), r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1
    )
    headers = extracts.groupBy(first_line.alias("header_line")).agg(
        count("*").alias("file_count"), F.min("filename").alias("first_file")
    )
    header_names = split_fields(col("header_line"))
    expected_names = _string_array_literal(fields)
    return headers.withColumns(
        {
            "unknown_columns": array_sort(
                array_except(array_remove(header_names, ""), expected_names)
            ),
            "missing_columns": array_sort(array_except(expected_names, header_names)),
        }
    )


def read_extract_lines(
    extracts: DataFrame,
    fields: Fields,
    only: DataFrame | None = None,
    piece_bytes: int = CHUNK_BYTES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return one row per data line with its file, 1-based ``line_number``, ``line``, ``values`` and header metadata.

    ``width`` is the header's field count, and ``places`` holds the header index of each of ``fields`` (-1 if absent).
    ``only`` is a materialized DataFrame with the ``filename`` and ``size_bytes`` of the files to read (default: all).
    Files in a folder can be any size because they are streamed in chunks of about ``piece_bytes``.
    """

    def read_blocks(size_filter: Column) -> DataFrame:
        files = with_sizes(extracts).filter(size_filter)
        if only is not None:
            files = files.join(
                hint_if_small(only.filter(size_filter).select("filename")),
                "filename",
                "left_semi",
            )
        if "content" in files.columns:
            return _split_line_blocks(
                files.withColumn("lines_skipped", lit(0)), block_lines
            )
        read_chunks = functools.partial(_pieces, piece_bytes=piece_bytes)
        return _split_line_blocks(
            read_file_chunks(
                files, read_chunks, "content binary, lines_skipped bigint"
            ),
            block_lines,
        )

    is_large = col("size_bytes") > block_lines * _LONG_LINE_BYTES
    blocks = read_blocks(~is_large)
    if only is None or not only.filter(is_large).isEmpty():
        repartitioned = read_blocks(is_large).repartition(
            get_shuffle_partition_count(extracts.sparkSession), "filename", "first_line"
        )
        blocks = blocks.union(repartitioned)

    field_indices = transform(
        _string_array_literal(fields),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    with_header = blocks.withColumn("header", split_fields(col("header_line")))
    with_metadata = with_columns_evaluated_once(
        with_header, width=size("header"), places=field_indices
    )
    lines = with_metadata.select(
        "*", posexplode_outer("lines").alias("index", "line")
    ).filter("line != ''")
    numbered_lines = lines.withColumn("line_number", col("first_line") + col("index"))
    projected = numbered_lines.select(
        "filename", "modified_at", "line_number", "line", "width", "places"
    )
    return with_columns_evaluated_once(projected, values=split_fields(col("line")))


def _split_line_blocks(chunks: DataFrame, block_lines: int) -> DataFrame:
    """Split the ``lines`` after each ``header_line`` into blocks, each with its ``first_line`` number."""
    text = replace(decode_utf8(col("content")), lit("\r\n"), lit("\n"))
    # Append an empty line so that a header-only file still has a valid block start.
    with_lines = chunks.withColumn("all_lines", split(concat(text, lit("\n")), "\n"))
    with_header = with_lines.withColumn(
        "header_line", get(array_remove("all_lines", ""), 0)
    )
    header_position = array_position("all_lines", col("header_line"))
    block_starts = sequence(
        header_position + 1, size("all_lines").cast("long"), lit(block_lines)
    )

    def build_block(start: Column) -> Column:
        lines = F.slice("all_lines", start.cast("int"), block_lines)
        return struct(
            (start + col("lines_skipped")).alias("first_line"), lines.alias("lines")
        )

    return with_header.select(
        "filename",
        "modified_at",
        "header_line",
        inline(transform(block_starts, build_block)),
    )


def parse_records(lines: DataFrame, fields: Fields) -> DataFrame:
    """Parse ``read_extract_lines`` output into typed columns. Rejected rows also get a ``reason`` and the raw ``line``.

    A field's column name gets a suffix (e.g. ``reason_1``) if it would collide in Spark with one of the
    ``METADATA_COLUMNS``, a policy column or another field.
    """
    value_count = size("values")
    width = col("width")
    errors = [
        when(
            value_count != width,
            format_string("%d fields under a header of %d", value_count, width),
        )
    ]
    names_by_priority = [*METADATA_COLUMNS, *dict.fromkeys([*POLICIES, *fields])]
    columns = []
    column_names = dict(
        zip(names_by_priority, deduplicate_column_names(names_by_priority))
    )
    for index, (name, field_type) in enumerate(fields.items()):
        raw_value = expr(f"get(values, places[{index}])")
        value = parse_field(raw_value, field_type)
        columns.append(value.alias(column_names[name]))
        errors.append(
            when(
                value.isNull() & (raw_value != ""),
                f"{name} is not a valid {field_type}",
            )
        )
    validated = lines.withColumn("reason", get(array_compact(array(*errors)), 0))
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    return validated.select(
        "filename", "modified_at", "line_number", *columns, "reason", rejected_line
    )


def validate_field_values(lines: DataFrame, fields: Fields) -> DataFrame:
    """Return the ``value_count`` and ``empty_count`` of each field's valid values, plus one row per invalid value.

    Only the invalid rows have a ``filename``, ``line_number`` and ``value``. Lines whose field count differs from the
    header's are skipped.
    """
    well_formed = lines.filter(size("values") == col("width"))
    present_fields = well_formed.select(
        "*", posexplode_outer("places").alias("field", "place")
    ).filter("place >= 0")
    value = col("values")[col("place")]
    validated = present_fields.withColumn(
        "invalid",
        is_invalid(value, _string_array_literal(fields.values())[col("field")]),
    )
    details = {
        "filename": col("filename"),
        "line_number": col("line_number"),
        "value": value,
    }
    error_columns = (
        when(col("invalid"), detail).alias(name) for name, detail in details.items()
    )
    results = validated.groupBy("field", *error_columns).agg(
        count("*").alias("value_count"), count_if(value == "").alias("empty_count")
    )
    return results.withColumn(
        "field_name", _string_array_literal(fields)[col("field")]
    ).drop("field")


def policy_columns(records: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the named columns cast to the policy schema, using doubles for decimals. Missing columns are null."""
    columns = []
    for name in names:
        source_column = col(name) if name in records.columns else lit(None)
        target_type = (
            DoubleType() if isinstance(POLICIES[name], DecimalType) else POLICIES[name]
        )
        columns.append(source_column.try_cast(target_type).alias(name))
    return columns


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per non-null ``id``, by file modification time, then file name and line number."""
    return latest_per_key(records.filter(col("id").isNotNull()), ["id"], DELIVERY_ORDER)


def find_conflicting_records(records: DataFrame) -> DataFrame:
    """Return the ids delivered with conflicting values, with their delivery count, differing fields and latest file."""
    fields = [name for name in records.columns if name not in ("id", *DELIVERY_ORDER)]
    # Compare hashes rather than raw values so that null counts as a distinct value.
    hashes = {name: xxhash64(quote_identifier(name)) for name in fields}
    differing_fields = (
        when(F.min(field_hash) != F.max(field_hash), name)
        for name, field_hash in hashes.items()
    )
    keyed_records = records.withColumn("id", *policy_columns(records, ["id"])).filter(
        col("id").isNotNull()
    )
    deliveries = keyed_records.groupBy("id").agg(
        count("*").alias("delivery_count"),
        array_compact(array(*differing_fields)).alias("differing_fields"),
        max_by("filename", struct(*DELIVERY_ORDER)).alias("newest_file"),
    )
    return deliveries.filter(size("differing_fields") > 0)


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def _read_through_header(reader: io.BufferedReader) -> bytes:
    """Read a file up to and including its header line, stripping any byte order mark."""
    lines = [reader.readline().removeprefix(BYTE_ORDER_MARK)]
    while lines[-1] in (b"\n", b"\r\n"):
        lines.append(reader.readline())
    return b"".join(lines)


def _read_header_record(stream: pa.NativeFile) -> Iterator[dict]:
    yield {"content": _read_through_header(io.BufferedReader(stream))}


def _pieces(stream: pa.NativeFile, piece_bytes: int) -> Iterator[dict]:
    """Yield chunks of complete lines, each prefixed with the file's header so it can be parsed independently."""
    reader = io.BufferedReader(stream)
    header = _read_through_header(reader)
    lines_skipped = 0
    while chunk := reader.read(piece_bytes) + reader.readline():
        yield {"content": header + chunk, "lines_skipped": lines_skipped}
        lines_skipped += chunk.count(b"\n")
