"""Best-effort recovery of table data from malformed HTML pages."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    expr,
    flatten,
    forall,
    inline,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)

from floodrate.functions.arrays import let
from floodrate.functions.cells import clean_cells, is_null_text, is_number
from floodrate.operators.joins import lookup_join
from floodrate.plans.pages.tables import (
    data_texts,
    flatten_header,
    explode_grid_rows,
    parse_pages,
    deduplicate_headers,
)
from floodrate.workspace import reliable_checkpoint


def recover_rows(pages: DataFrame) -> DataFrame:
    """Recover each page's data rows, with ``headers``, cleaned ``values`` and the ``repairs`` applied to the page.

    Unclosed and misnested tags are closed, orphan rows are wrapped in a table, and the first span wins on overlap. The
    table with the most non-empty cells is selected, nested or not, which skips menus and layout tables. Blank rows,
    spacer columns and repeated headers are then dropped, and a header written in ``td`` cells is detected.
    Well-formed pages pass through with no repairs.
    """
    tables = reliable_checkpoint(
        _select_largest_tables(parse_pages(pages, lenient=True))
    )
    metadata = tables.select(
        "source",
        "repairs",
        _non_empty_column_mask().alias("used"),
        _max_numeric_count().alias("most_numbers"),
    )
    rows = lookup_join(explode_grid_rows(tables), metadata, ["source"]).withColumn(
        "is_data", col("section") == "data"
    )
    for step in (
        _drop_blank_rows,
        _drop_spacer_columns,
        _promote_header,
        _drop_repeated_headers,
    ):
        rows = step(rows)

    def build_column_name(_: Column, column_index: Column) -> Column:
        return let(
            transform("header", lambda level: level[column_index]),
            lambda levels: flatten_header(levels, column_index),
        )

    return rows.select(
        "source",
        (row_number().over(_row_order_window()) - 1).alias("row_index"),
        let(transform("cells", build_column_name), deduplicate_headers).alias(
            "headers"
        ),
        clean_cells(col("cells")).alias("values"),
        "repairs",
    )


def _select_largest_tables(parsed_pages: DataFrame) -> DataFrame:
    """Select each page's table with the most non-empty cells, counting a colspan once. Ties go to the outermost."""

    def build_sort_key(table: Column, index: Column) -> Column:
        boxes = F.filter(
            concat(flatten(table["bands"]["boxes"]), table["wide_boxes"]), _has_text
        )
        non_empty_count = aggregate(
            boxes, lit(0).cast("long"), lambda acc, box: acc + box["rows"]
        )
        return struct(-non_empty_count, table["depth"], index.alias("index"))

    with_selection = parsed_pages.filter("size(tables) > 0").withColumn(
        "choice", array_min(transform("tables", build_sort_key))
    )
    index = col("choice.index")
    default_index = array_position("tables.depth", 0) - 1
    tables = with_selection.select(
        "source",
        (index != default_index).alias("unusual"),
        inline(F.slice("tables", index + 1, 1)),
    )
    return _record_repair(tables, "layout_tables", col("unusual"))


def _has_text(box: Column) -> Column:
    return box["text"] != ""


def _non_empty_column_mask() -> Column:
    """Return a boolean array marking the table columns that contain any text."""

    def build_band_mask(band: Column) -> Column:
        overlapping_boxes = F.filter(
            "wide_boxes",
            lambda box: band["left"].between(box["left"], box["right"] - 1),
        )
        is_non_empty = exists(concat(band["boxes"], overlapping_boxes), _has_text)
        return array_repeat(is_non_empty, (band["right"] - band["left"]).cast("int"))

    return flatten(transform("bands", build_band_mask))


def _max_numeric_count() -> Column:
    """Return the maximum number of numeric cells in any column of a table."""
    return array_max(
        transform("bands", lambda band: size(F.filter(data_texts(band), is_number)))
    )


def _record_repair(rows: DataFrame, repair: str, condition: Column) -> DataFrame:
    return rows.withColumn(
        "repairs",
        when(condition, array_append("repairs", repair)).otherwise(col("repairs")),
    )


def _row_order_window() -> WindowSpec:
    return Window.partitionBy("source").orderBy(desc("section"), "row_index")


def _full_table_window() -> WindowSpec:
    return _row_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _drop_rows(rows: DataFrame, repair: str, should_drop: Column) -> DataFrame:
    return _record_repair(
        rows, repair, bool_or(should_drop).over(_full_table_window())
    ).filter(~should_drop)


def _drop_blank_rows(rows: DataFrame) -> DataFrame:
    return _drop_rows(rows, "blank_rows", array_max("cells") == "")


def _drop_spacer_columns(rows: DataFrame) -> DataFrame:
    without_spacers = rows.withColumn(
        "cells", F.filter("cells", lambda _, column_index: col("used")[column_index])
    )
    return _record_repair(
        without_spacers, "spacer_columns", array_contains("used", False)
    ).drop("used")


def _promote_header(rows: DataFrame) -> DataFrame:
    """Promote the first row to a header if it has no nulls or digits and a column below it is entirely numeric."""
    numbered_rows = rows.withColumns(
        {
            "place": row_number().over(_row_order_window()),
            "height": count("*").over(_full_table_window()),
        }
    )
    is_text_only = forall(
        "cells", lambda cell: ~is_null_text(cell) & ~cell.rlike("[0-9]")
    )
    is_above_numeric_column = expr(
        "is_data AND place = 1 AND height > 1 AND most_numbers = height - 1"
    )
    flagged_rows = numbered_rows.withColumn(
        "promoted", is_above_numeric_column & is_text_only
    )
    with_repairs = _record_repair(
        flagged_rows,
        "header_in_plain_cells",
        bool_or("promoted").over(_full_table_window()),
    )
    return with_repairs.withColumn("is_data", col("is_data") & ~col("promoted"))


def _drop_repeated_headers(rows: DataFrame) -> DataFrame:
    """Return the data rows that do not duplicate a header row, each with its table's ``header`` rows attached."""
    header = collect_list(when(~col("is_data"), col("cells"))).over(
        _full_table_window()
    )
    data_rows = rows.withColumn("header", header).filter("is_data")
    return _drop_rows(
        data_rows, "repeated_headers", array_contains("header", col("cells"))
    )
