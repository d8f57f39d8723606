"""Extract the first table of each HTML page: its grid, column names, column types and cleaned cells.

Pages are rows of (``source``, ``html``). A parsed page stores each cell once, with its position and spans (see
``grids``). Spans are expanded and short rows padded one band (a run of identical columns) at a time, so no row ever
materializes a full grid. Only ``explode_grid_rows`` shuffles, and pages are processed independently.
"""

import gc
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodrate.functions.arrays import let
from floodrate.functions.cells import (
    COLUMN_TYPES,
    LABELS,
    clean_cells,
    column_type,
    is_null_text,
    extract_label,
)
from floodrate.operators.parallel import ensure_min_partitions
from floodrate.plans.pages.grids import LAYOUT_FIELDS
from floodrate.plans.pages.markup import tables_in
from floodrate.plans.pages.portions import chunk_by_size

PAGE_SUFFIX = ".html"
VALUE_COLUMNS = [f"{name}_value" for name in COLUMN_TYPES]

_PARSED_SCHEMA = f"source string, tables array<struct<{LAYOUT_FIELDS}, depth: int, repairs: array<string>>>"

# As Python objects, a page's cells use many times more memory than its HTML.
_MAX_BATCH_CHARS = 250_000


def is_page(source: Column) -> Column:
    """Check whether a relative path is a page: directly in the input directory and ending in lowercase .html."""
    return source.endswith(PAGE_SUFFIX) & ~source.contains("/")


def parse_pages(pages: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse each page into ``tables`` with ``markup.tables_in``, in small batches to limit memory use per task."""
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_chunk(records: list[tuple[str, str]]) -> pa.Table:
        rows = [
            {"source": source, "tables": tables_in(html, lenient)}
            for source, html in records
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (source.as_py(), html.as_py() or "")
            for batch in batches
            for source, html in zip(*batch.columns)
        )
        for chunk in chunk_by_size(
            records, lambda page: len(page[1]), _MAX_BATCH_CHARS
        ):
            with _gc_disabled():
                parsed = parse_chunk(chunk)
            yield from parsed.to_batches()

    html_pages = ensure_min_partitions(
        pages.where(is_page(col("source"))).select("source", "html"), "source"
    )
    return html_pages.mapInArrow(parse_batches, schema)


def extract_first_tables(pages: DataFrame) -> DataFrame:
    """Return each page's ``status`` with its first table's ``grids.LAYOUT_FIELDS``, or a ``reason`` if it has none."""
    has_table = size("tables") > 0
    return parse_pages(pages).select(
        "source",
        when(has_table, "converted").otherwise("no_table").alias("status"),
        when(~has_table, "no visible table with text").alias("reason"),
        inline_outer("tables"),
    )


def page_status(pages: DataFrame) -> DataFrame:
    """Return each file's ``status``, ``reason`` and table shape. Files that are not pages are marked 'ignored'."""
    column_count = col("width").try_cast("int").alias("column_count")
    shapes = extract_first_tables(pages).select(
        "source", "status", "header_rows", "data_rows", column_count, "reason"
    )
    ignored = pages.where(~is_page(col("source"))).select(
        "source", lit("ignored").alias("status")
    )
    return shapes.unionByName(ignored, allowMissingColumns=True)


def explode_grid_cells(tables: DataFrame) -> DataFrame:
    """Explode ``extract_first_tables`` output to each cell's raw text, keyed by section, row and column."""
    bands = tables.withColumn("band", explode("bands"))
    texts = bands.select(
        "*", posexplode(_band_texts(col("band"))).alias("row", "cell_text")
    )
    col_index_expr = (
        "explode(sequence(int(band.left), int(band.right - 1))) AS col_index"
    )
    return _with_sections(texts).selectExpr(
        "source", "section", "row_index", col_index_expr, "cell_text"
    )


def explode_grid_rows(tables: DataFrame) -> DataFrame:
    """Explode ``extract_first_tables`` output to one ``cells`` array of raw text per section and row."""
    # Add a zero-width sentinel box at the left edge so that rows without cells still appear in the output.
    sentinel_box = "named_struct('top', 0, 'rows', header_rows + data_rows, 'text', '', 'left', 0L, 'right', 0L)"
    boxes = tables.select("*", inline(concat(all_boxes(), array(expr(sentinel_box)))))
    box_rows = boxes.withColumn(
        "row", explode(sequence("top", col("top") + col("rows") - 1))
    )
    run = expr(
        "named_struct('start', int(left), 'length', int(right - left), 'text', text)"
    )
    rows = box_rows.groupBy("source", "header_rows", "width", "row").agg(
        collect_list(run).alias("stretches")
    )
    cells = let(
        sort_array("stretches"),
        lambda runs: _expand_runs(runs, "start", "length", col("width")),
    )
    return _with_sections(rows).select(
        "source", "section", "row_index", cells.alias("cells")
    )


def all_boxes() -> Column:
    """Return an array containing each of a table's boxes exactly once."""
    return concat(flatten("bands.boxes"), "wide_boxes")


def data_texts(band: Column) -> Column:
    """Return the text of each data row in one of a table's ``bands``."""
    return F.slice(_band_texts(band), col("header_rows") + 1, col("data_rows"))


def with_headers(tables: DataFrame) -> DataFrame:
    """Add ``headers``: a flattened, unique name for each column."""

    def get_band_headers(band: Column) -> Column:
        col_indices = sequence(band["left"], band["right"] - 1)
        levels = F.slice(_band_texts(band), 1, col("header_rows"))
        return let(
            levels,
            lambda levels: transform(
                col_indices, lambda col_index: flatten_header(levels, col_index)
            ),
        )

    return tables.withColumn(
        "headers",
        let(flatten(transform("bands", get_band_headers)), deduplicate_headers),
    )


def flatten_header(levels: Column, col_index: Column) -> Column:
    """Join a column's header ``levels`` with '_', naming blanks 'Unnamed'. Use its index if there is no header."""

    def format_level(text: Column, level: Column) -> Column:
        suffix = when(size(levels) > 1, concat(lit("_level_"), level))
        return when(text != "", text).otherwise(
            concat_ws("", lit("Unnamed: "), col_index, suffix)
        )

    return when(
        size(levels) > 0, array_join(transform(levels, format_level), "_")
    ).otherwise(col_index.cast("string"))


def deduplicate_headers(names: Column) -> Column:
    """Make ``names`` unique by giving the n-th duplicate of a name the n-th unused suffix out of .1, .2, etc."""

    def rename_duplicates(ordered: Column, suffixed: Column) -> Column:
        def rename_run(start: Column, end: Column) -> Column:
            name = ordered[start]["name"]
            suffixes = sequence(lit(1), end - start + size(suffixed))
            available = array_except(
                transform(suffixes, lambda suffix: concat_ws(".", name, suffix)),
                suffixed,
            )
            new_names = when(
                end - start > 1, F.slice(available, 1, end - start - 1)
            ).otherwise(array())
            return concat(array(name), new_names)

        def find_boundaries(offset: int) -> Column:
            indices = sequence(lit(0), size(ordered) - 1)
            return F.filter(
                indices,
                lambda i: ~get(ordered, i + offset)["name"].eqNullSafe(
                    ordered[i]["name"]
                ),
            )

        runs = zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: rename_run(first, last + 1),
        )
        indexed_names = zip_with(
            ordered["place"],
            flatten(runs),
            lambda pos, name: struct(pos, name.alias("name")),
        )
        return sort_array(indexed_names)["name"]

    ordered = sort_array(
        transform(
            names, lambda name, pos: struct(name.alias("name"), pos.alias("place"))
        )
    )
    suffixed = array_distinct(F.filter(names, lambda name: name.rlike(r"\.[0-9]+\z")))
    unique_names = let(
        suffixed,
        lambda suffixed: let(
            ordered, lambda ordered: rename_duplicates(ordered, suffixed)
        ),
    )
    return when(size(array_distinct(names)) < size(names), unique_names).otherwise(
        names
    )


def extract_typed_tables(pages: DataFrame, infer_types: bool = True) -> DataFrame:
    """Run ``extract_first_tables`` and add ``headers``, ``column_types`` and ``band_types``.

    Disable type inference to keep codes such as 007 intact.
    """
    types = transform(
        "bands",
        lambda band: (
            let(data_texts(band), column_type) if infer_types else lit("string")
        ),
    )
    column_types_expr = "flatten(zip_with(bands, band_types, (band, type) -> array_repeat(type, int(band.right - band.left))))"
    typed = with_headers(extract_first_tables(pages)).withColumn("band_types", types)
    return typed.withColumn("column_types", expr(column_types_expr))


def explode_typed_bands(
    tables: DataFrame, *page_columns: str, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Explode ``extract_typed_tables`` output to one row per band, or a single row for a page without a table.

    Each row has the ``source``, the ``page_columns``, and the band's ``first_column``, column ``names`` and
    ``column_type``. Cleaned values go in the ``VALUE_COLUMNS`` array of that type. A page's rows are contiguous.
    """
    bands = _explode_bands(tables, column_type="band_types").withColumn(
        "cleaned", clean_cells(col("cells"), labels)
    )
    value_exprs = (
        f"cast(if(column_type = '{name}', cleaned, array()) AS array<{name}>) AS {column}"
        for name, column in zip(COLUMN_TYPES, VALUE_COLUMNS)
    )
    return bands.selectExpr(
        "source", *page_columns, "first_column", "names", "column_type", *value_exprs
    )


def explode_typed_cells(bands: DataFrame) -> DataFrame:
    """Convert ``explode_typed_bands`` output to long format, one row per data cell, so all pages share a schema."""
    cells = _explode_columns(bands).select(
        "*", posexplode(arrays_zip(*VALUE_COLUMNS)).alias("row_index", "cell")
    )
    return cells.select(
        "source", "row_index", "col_index", "header", "column_type", "cell.*"
    )


def count_cells(tables: DataFrame) -> DataFrame:
    """Return each page's metadata from ``extract_typed_tables`` with its total and null data cell counts."""

    def add_null_count(total: Column, band: Column) -> Column:
        return total + size(F.filter(data_texts(band), is_null_text)) * (
            band["right"] - band["left"]
        )

    cell_count = zeroifnull(col("width") * col("data_rows")).alias("cell_count")
    null_count = zeroifnull(
        aggregate("bands", lit(0).cast("long"), add_null_count)
    ).alias("null_cells")
    return tables.select(
        "source", "status", "reason", "headers", "column_types", cell_count, null_count
    )


def get_column_headers(tables: DataFrame) -> DataFrame:
    """Return the header of every column in ``extract_first_tables`` output."""
    tables_with_headers = with_headers(tables.where("status = 'converted'"))
    return tables_with_headers.select(
        "source", posexplode_outer("headers").alias("col_index", "header")
    )


def column_types(tables: DataFrame) -> DataFrame:
    """Return the inferred type and null count of every column in ``extract_first_tables`` output."""
    bands = tables.withColumn("band", explode("bands")).withColumn(
        "cells", data_texts(col("band"))
    )
    null_count = size(F.filter("cells", is_null_text)).cast("long")
    band_stats = bands.withColumns(
        {"column_type": column_type(col("cells")), "null_count": null_count}
    )
    col_index_expr = (
        "explode(sequence(int(band.left), int(band.right - 1))) AS col_index"
    )
    return band_stats.selectExpr("source", col_index_expr, "column_type", "null_count")


def count_stripped_labels(tables: DataFrame) -> DataFrame:
    """Count the cells that have a label stripped, per column and label.

    A label that differs from the column header is probably real data, so it is flagged as ``suspicious``.
    """
    labels = array_remove(transform("cells", lambda cell: extract_label(cell)), "")
    bands = _explode_bands(with_headers(tables)).withColumn("labels", labels)
    label_counts = bands.withColumn("label", explode(array_distinct("labels")))
    label_counts = label_counts.withColumn(
        "cell_count", expr("bigint(size(filter(labels, other -> other = label)))")
    )
    is_suspicious = (col("label") != col("header")).alias("suspicious")
    return _explode_columns(label_counts).select(
        "source", "col_index", "label", "header", "cell_count", is_suspicious
    )


def _band_texts(band: Column) -> Column:
    """Return the text of every row in a band, header rows first."""
    overlapping = F.filter(
        "wide_boxes",
        lambda box: (box["left"] <= band["left"]) & (band["left"] < box["right"]),
    )
    boxes = band["boxes"]
    height = col("header_rows") + col("data_rows")
    expanded = let(
        sort_array(concat(boxes, overlapping)),
        lambda boxes: _expand_runs(boxes, "top", "rows", height),
    )
    return when(size(boxes) == height, boxes["text"]).otherwise(expanded)


def _expand_runs(runs: Column, start: str, length: str, total: Column) -> Column:
    """Expand sorted ``runs`` into an array of ``total`` strings, padding gaps with empty strings.

    ``start`` and ``length`` name the fields that hold the offset and repeat count of each run's ``text``.
    """

    def get_end_offset(run_count: Column) -> Column:
        return when(
            run_count > 0, runs[run_count - 1][start] + runs[run_count - 1][length]
        ).otherwise(0)

    def expand_run(run: Column, index: Column) -> Column:
        gap = array_repeat(lit(""), run[start] - get_end_offset(index))
        return concat(gap, array_repeat(run["text"], run[length]))

    trailing_padding = array_repeat(
        lit(""), total.cast("int") - get_end_offset(size(runs))
    )
    return concat(flatten(transform(runs, expand_run)), trailing_padding)


def _with_sections(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "if(row < header_rows, 'header', 'data') AS section",
        "if(row < header_rows, row, row - header_rows) AS row_index",
    )


def _explode_bands(tables_with_headers: DataFrame, **array_columns: str) -> DataFrame:
    names = expr(
        "transform(bands, band -> slice(headers, int(band.left) + 1, int(band.right - band.left)))"
    )
    extra_arrays = (col(column).alias(alias) for alias, column in array_columns.items())
    zipped = arrays_zip(col("bands").alias("band"), names.alias("names"), *extra_arrays)
    bands = tables_with_headers.select("*", inline_outer(zipped))
    return bands.withColumns(
        {"first_column": col("band.left").cast("int"), "cells": data_texts(col("band"))}
    )


def _explode_columns(bands: DataFrame) -> DataFrame:
    columns = bands.select("*", posexplode("names").alias("place", "header"))
    return columns.withColumn("col_index", col("first_column") + col("place"))


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Temporarily disable the cyclic garbage collector.

    Parsing allocates millions of small lists but no reference cycles, and scanning them would double the parse time.
    """
    gc.disable()
    try:
        yield
    finally:
        gc.enable()
