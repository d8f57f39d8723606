"""Test HTML table extraction against a plain Python reference parser. All markup is synthetic."""

import collections
import itertools
import random
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodrate.plans.pages import jobs, queries, tables
from floodrate.plans.pages.markup import tables_in
from floodrate.plans.pages.recovery import recover_rows
from floodrate.plans.steps import queries as steps
from floodrate.sources.folders import Folder
from floodrate.sources.tables import read_table
from tests import awkward
from tests.compare import assert_rows
from tests.plain_pages import (
    COLUMN_TYPES,
    LABEL_PATTERN,
    NULL_VALUES,
    parse_first_table,
    read_page_tables,
    cast_cell,
    strip_label,
)
from tests.tables import read_files, read_rows, write_files


def converted(data_dir):
    return [
        (source, table) for source, table in read_page_tables(data_dir).items() if table
    ]


def reference_typed_cells(data_dir):
    return [
        (
            source,
            row,
            column,
            name,
            dtype,
            *(cast_cell(cell, dtype) if dtype == t else None for t in COLUMN_TYPES),
        )
        for source, table in converted(data_dir)
        for column, (name, dtype, cells) in enumerate(
            zip(table.names(), table.types(), table.columns())
        )
        for row, cell in enumerate(cells)
    ]


def reference_field_definitions(data_dir):
    for source, table in converted(data_dir):
        names = table.names()
        for index, row in enumerate(
            table.data if {"Name", "Type"} <= set(names) else []
        ):
            cells = {
                name: strip_label(cell)
                for name, cell in zip(names, row)
                if cell not in NULL_VALUES
            }
            yield source, index, *map(
                cells.get, ["Name", "Title", "Type", "Description", "Is Searchable"]
            )


def make_pages_df(spark, **pages):
    return spark.createDataFrame(
        [(f"{name}.html", html) for name, html in pages.items()],
        "source string, html string",
    )


def build_table_grids(page):
    """Expand the cell spans of a page's first table into header and data rows, asserting that none overlap."""
    for table in tables_in(page):
        grid = [
            [None] * table["width"]
            for _ in range(table["header_rows"] + table["data_rows"])
        ]
        for top, rowspan, text, left, right in sum(
            (spans for _, _, spans in table["bands"]), table["wide_boxes"]
        ):
            for row, column in itertools.product(
                range(top, top + rowspan), range(left, right)
            ):
                assert grid[row][column] is None
                grid[row][column] = text
        grid = [[text or "" for text in row] for row in grid]
        yield grid[: table["header_rows"]], grid[table["header_rows"] :]


def test_table_grid_matches_reference(spark, data_dir):
    expected = [
        (source, section, row, column, cell)
        for source, table in converted(data_dir)
        for section, rows in (("header", table.header), ("data", table.data))
        for row, cells in enumerate(rows)
        for column, cell in enumerate(cells)
    ]
    assert_rows(queries.html_table_grid(spark, data_dir), expected)


def test_column_headers_match_reference(spark, data_dir):
    expected = [
        (source, *column)
        for source, table in converted(data_dir)
        for column in enumerate(table.names())
    ]
    assert_rows(queries.html_column_headers(spark, data_dir), expected)


def test_column_types_match_reference(spark, data_dir):
    expected = [
        (source, index, dtype, sum(cell in NULL_VALUES for cell in cells))
        for source, table in converted(data_dir)
        for index, (dtype, cells) in enumerate(zip(table.types(), table.columns()))
    ]
    assert_rows(queries.html_column_types(spark, data_dir), expected)


def test_label_cleanup_matches_reference(spark, data_dir):
    counts = collections.Counter(
        (source, index, " ".join(label[1].split()), name)
        for source, table in converted(data_dir)
        for index, (name, cells) in enumerate(zip(table.names(), table.columns()))
        for label in filter(None, map(LABEL_PATTERN.match, cells))
    )
    expected = [(*key, count, key[2] != key[3]) for key, count in counts.items()]
    assert_rows(queries.html_label_cleanup(spark, data_dir), expected)


def test_page_status_matches_reference(spark, any_dir):
    reference_tables = read_page_tables(any_dir)
    expected = []
    for source in (page["source"] for page in read_rows(any_dir, "html_pages")):
        if table := reference_tables.get(source):
            expected.append(
                (
                    source,
                    "converted",
                    len(table.header),
                    len(table.data),
                    len(table.names()),
                )
            )
        else:
            expected.append(
                (
                    source,
                    "no_table" if source in reference_tables else "ignored",
                    None,
                    None,
                    None,
                )
            )
    assert_rows(queries.html_page_status(spark, any_dir), expected)


def test_converted_tables_match_reference(spark, any_dir):
    assert_rows(
        queries.convert_html_tables(spark, any_dir), reference_typed_cells(any_dir)
    )


def test_individual_steps_match_reference(spark, awkward_dir):
    rows = [
        (source, *row)
        for source, table in converted(awkward_dir)
        for row in enumerate(table.data)
    ]
    stripped_cells = [
        (source, row, column, cell, strip_label(cell))
        for source, row, cells in rows
        for column, cell in enumerate(cells)
    ]
    assert_rows(steps.extract_first_table(spark, awkward_dir), rows)
    assert_rows(steps.strip_label_prefix(spark, awkward_dir), stripped_cells)
    assert_rows(
        steps.clean_table_cells(spark, awkward_dir), reference_typed_cells(awkward_dir)
    )


def test_header_layouts_match_reference(spark, any_dir):
    layouts = collections.defaultdict(dict)
    for source, table in converted(any_dir):
        layouts[tuple(table.names()), tuple(table.types())][source] = len(table.data)
    expected = [
        (min(counts), list(names), list(dtypes), len(counts), sum(counts.values()))
        for (names, dtypes), counts in layouts.items()
    ]
    assert_rows(queries.html_header_layouts(spark, any_dir), expected)


def test_field_definitions_match_reference(spark, any_dir):
    assert_rows(
        queries.refresh_field_dictionaries(spark, any_dir),
        reference_field_definitions(any_dir),
    )


def test_version_changes_match_reference(spark, any_dir):
    versions = collections.defaultdict(dict)
    for source, _, name, *definition in reference_field_definitions(any_dir):
        if name is not None and (
            match := re.fullmatch(r"(.+)\.v([1-9][0-9]{0,8})\.html", source)
        ):
            versions[match[1], int(match[2])].setdefault(name, definition)
    expected = []
    for previous, current in itertools.pairwise(sorted(versions)):
        for name in (
            versions[previous].keys() | versions[current].keys()
            if previous[0] == current[0]
            else ()
        ):
            old = versions[previous].get(name)
            new = versions[current].get(name)
            if old != new:
                change = (
                    "added" if old is None else "removed" if new is None else "changed"
                )
                expected.append(
                    (
                        *current,
                        name,
                        previous[1],
                        change,
                        old and old[1],
                        new and new[1],
                    )
                )
    assert_rows(queries.dictionary_version_changes(spark, any_dir), expected)


@pytest.mark.parametrize(
    "source, header, data",
    [
        ("first_visible.html", [["Zone", "Rate"]], [["AE", "1.5"]]),
        ("hidden_parts.html", [["a", "b"]], [["x!", "kepton"]]),
        ("spacing.html", [], [["a b", "c  d", "e f", "g h\ti", "x &amp; ²"]]),
        ("nested.html", [["a", "b"]], [["in north south out", "2"]]),
        (
            "spans.html",
            [["Id", "Rate", "Rate", ""], ["Id", "Basic", "", ""]],
            [
                ["wide", "wide", "1", ""],
                ["wide", "wide", "2", "tall"],
                ["short", "", "", "tall"],
                ["All", "9", "", ""],
            ],
        ),
    ],
)
def test_edge_case_pages_parse_to_expected_grids(source, header, data):
    assert list(build_table_grids(awkward.PAGES[source])) == [(header, data)]


CONTENT = st.lists(
    st.sampled_from(
        [
            "a",
            "1 < 2",
            " ",
            "\n",
            "&nbsp;",
            "<br>",
            "<b>",
            "</b>",
            "<i style='display:none'>",
            "</i>",
        ]
    )
)
CELL = st.tuples(
    st.sampled_from(["<td", "<th", "<TD"]),
    st.sampled_from(["", "", " colspan=2", " colspan=0000000004"]),
    st.sampled_from(
        [
            ">",
            ">",
            " rowspan=2>",
            " rowspan='3'>",
            ' title="a>b">',
            ' style="display: none">',
        ]
    ),
    CONTENT.map("".join),
    st.sampled_from(["", "</td>", "<!-- <td>x -->"]),
).map("".join)
ROW_START = st.sampled_from(
    ["<tr>", "<tr>", "<thead><tr>", "<tbody><tr>", "<tfoot><tr>"]
)
ROW = st.tuples(ROW_START, st.lists(CELL).map("".join))


@given(st.lists(ROW.map("".join)))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_generated_tables_match_reference_parser(rows):
    page = f"<table>{''.join(rows)}</table>"
    expected = parse_first_table(page)
    assert list(build_table_grids(page)) == (
        [(expected.header, expected.data)] if expected else []
    )


def test_many_unbalanced_tags_do_not_hang_parser():
    page = "<table><tr><td>" + "<b>x" * 200_000 + "</i>" * 200_000 + "</b>" * 100_000
    assert list(build_table_grids(page)) == [([], [["x" * 200_000]])]


def test_parses_abruptly_closed_comment_and_escaped_style():
    assert list(
        build_table_grids("<!--><table><tr><td>a<td style='display&#58;none'>b</table>")
    ) == [([], [["a"]])]


def test_spark_expands_random_spans_and_renames_duplicate_headers(spark):
    rng = random.Random(1)

    def make_row(tag):
        spans = (
            f"colspan={rng.choice([1, 1, 2, 5])} rowspan={rng.choice([1, 1, 3])}"
            for _ in range(rng.randrange(5))
        )
        return "<tr>" + "".join(
            f"<{tag} {span}>{rng.choice(['a', 'a.1', 'a.3', 'b', ''])}"
            for span in spans
        )

    pages = {
        str(n): "<table>" + "".join(map(make_row, ["th"] * (n % 3) + ["td"] * (n % 5)))
        for n in range(300)
    }
    tables_df = tables.extract_first_tables(make_pages_df(spark, **pages))
    reference_tables = {
        f"{name}.html": table
        for name, html in pages.items()
        if (table := parse_first_table(html))
    }
    rows = [
        (source, section, *indexed_row)
        for source, table in reference_tables.items()
        for section in ("header", "data")
        for indexed_row in enumerate(getattr(table, section))
    ]
    assert_rows(tables.explode_grid_rows(tables_df), rows)
    assert_rows(
        tables.explode_grid_cells(tables_df),
        [(*key, *cell) for *key, cells in rows for cell in enumerate(cells)],
    )
    headers = [
        (source, *column)
        for source, table in reference_tables.items()
        for column in enumerate(table.names())
    ]
    assert_rows(tables.get_column_headers(tables_df), headers)


def test_supports_very_large_spans(spark):
    pages = make_pages_df(
        spark,
        wide="<table><tr><td colspan=1200 rowspan=99999999999>a<td>b<tr><td>c</table>",
    )
    rows_df = tables.explode_grid_rows(tables.extract_first_tables(pages)).select(
        "cells"
    )
    assert_rows(rows_df, [(["a"] * 1200 + [last_cell],) for last_cell in "bc"])
    status_df = tables.page_status(
        make_pages_df(spark, huge="<table><tr><td colspan=2000000000>a<td>b</table>")
    )
    assert_rows(
        status_df.drop("reason"), [("huge.html", "converted", 0, 1, 2_000_000_001)]
    )


def test_converts_thirty_million_cell_table_standalone_and_nested(spark, tmp_path):
    large_table = (
        "<table><tr>" + "<td colspan=1000>x" * 30 + "<tr><td>y" * 1000 + "</table>"
    )
    pages = make_pages_df(
        spark, vast=large_table, nested=f"<table><tr><td>{large_table}<td>z</table>"
    )
    assert_rows(
        jobs.convert_pages(pages, str(tmp_path)).select("status"), [("converted",)] * 2
    )
    assert (
        pq.read_table(tmp_path / "vast.parquet", columns=["29999"])[0].to_pylist()
        == ["x"] + [None] * 1000
    )
    lines = (tmp_path / "vast.csv").read_text().splitlines()
    assert lines[1:] == [",".join("x" * 30_000), *["y" + "," * 29_999] * 1000]
    assert (tmp_path / "nested.csv").read_text() == f"0,1\n{'x' * 30}{'y' * 1000},z\n"


def test_header_suffixing_scales_to_many_duplicates(spark):
    tables_df = tables.extract_first_tables(
        make_pages_df(spark, wide="<table><tr><th colspan=100000>a<th>a.2</table>")
    )
    assert tables.with_headers(tables_df).first().headers == [
        "a",
        "a.1",
        *(f"a.{n}" for n in range(3, 100_001)),
        "a.2",
    ]


def test_reads_only_html_files_but_reports_status_for_all(spark, tmp_path):
    folder = write_files(
        tmp_path,
        dict.fromkeys(["a.html", "b.htm", "c.HTML", "d.html.bak"], b"<table><tr><td>1"),
    )
    assert_rows(jobs.read_pages(spark, folder), [("a.html", "<table><tr><td>1")])
    status_df = tables.page_status(jobs.read_page_folder(spark, folder)).select(
        "status"
    )
    assert_rows(status_df, [("converted",), *[("ignored",)] * 3])


def test_flat_folder_is_listed_in_bounded_batches(tmp_path):
    write_files(tmp_path, {f"{n}.html": b"" for n in range(10_001)})
    assert [len(batch) for batch in Folder(f"file:{tmp_path}").entries("")] == [
        10_000,
        1,
    ]


def test_convert_folder_writes_output_alongside_source_pages(spark, tmp_path):
    pages = {source: html.encode() for source, html in awkward.PAGES.items()}
    folder = write_files(
        tmp_path / "my pages", pages | {"a.csv": b"from an earlier run"}
    )
    report = {
        row.source: row.status for row in jobs.convert_folder(spark, folder).collect()
    }

    files = read_files(tmp_path / "my pages")
    assert pages.items() <= files.items()
    assert (
        report["empty.html"] == "no_table"
        and report["_under.html"] == report[".dot.html"] == "converted"
    )
    assert "sub/page.html" not in report and "upper.HTML" not in report
    assert (
        files["a.v2.csv"] == b"0\n1\n"
        and files["a.csv"] == b'0\n"say ""hi"", twice"\n""\n'
    )
    names = pq.read_table(f"{folder}/repeats.parquet").column_names
    assert names == [
        "a",
        "a.2",
        "a.1",
        "A",
        "Unnamed: 4",
        "a.3",
        "source",
        "Unnamed: 4.1",
    ]
    assert files["types.csv"].decode() == pd.read_parquet(
        f"{folder}/types.parquet"
    ).to_csv(index=False)


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.convert_folder(spark, str(tmp_path / "absent"))
    assert jobs.convert_folder(spark, str(tmp_path)).isEmpty()


def test_leading_zeros_are_preserved_without_type_inference(spark, tmp_path):
    jobs.convert_pages(
        make_pages_df(spark, codes="<table><tr><td>007</table>"),
        str(tmp_path),
        infer_types=False,
    )
    assert pq.read_table(tmp_path / "codes.parquet").to_pylist() == [{"0": "007"}]


def test_failed_page_does_not_abort_job(spark, tmp_path):
    (tmp_path / "blocked.parquet" / "in the way").mkdir(parents=True)
    html = "<table><tr><td>1</table>"
    report_df = jobs.convert_pages(
        make_pages_df(spark, blocked=html, fine=html), str(tmp_path)
    )
    assert_rows(
        report_df.select("source", "status"),
        [("blocked.html", "failed"), ("fine.html", "converted")],
    )
    assert not list(tmp_path.glob("*.partial"))


def test_rejected_pages_include_reasons(spark, awkward_dir, tmp_path):
    jobs.check_pages(read_table(spark, awkward_dir, "html_pages"), str(tmp_path))
    expected = [
        (f"{name}.html", "no_table", "no visible table with text")
        for name in ("empty", "prose", "decoys")
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/rejected_pages"), expected)


def test_layout_tables_have_all_rows_and_unique_column_names(
    spark, awkward_dir, tmp_path
):
    layouts = jobs.combine_by_layout(
        read_table(spark, awkward_dir, "html_pages"), str(tmp_path)
    ).collect()
    layout_dfs = {
        layout.first_source: spark.read.parquet(layout.path) for layout in layouts
    }
    assert [layout_dfs[layout.first_source].count() for layout in layouts] == [
        layout.data_rows for layout in layouts
    ]
    assert_rows(
        layout_dfs[".dot.html"],
        [(source, 0, 1) for source in (".dot.html", "_under.html", "a.v2.html")],
    )
    assert {"source", "source_1", "a", "A_1"} <= set(layout_dfs["repeats.html"].columns)


def test_recovers_rows_from_malformed_markup(spark):
    header = "<tr><th>Zone</th><th>Rate</th></tr>"
    first_row = "<tr><td>AE</td><td>1</td></tr>"
    second_row = "<tr><td>X</td><td>1</td></tr>"
    valid = f"<table>{header}{first_row}{second_row}</table>"
    pages = {
        "sound": valid,
        "layout_tables": f"<table><tr><td>Home</td></tr></table><table><tr><td>Menu</td><td>{valid}</td></tr></table>",
        "missing_table_tag": f"<div>{header}{first_row}{second_row}</table>",
        "unclosed_or_misnested_tags": f"<table>{header}<tr><td><b><i>AE</b></i><td>1<tr><td>X<td>1</tr></td>",
        "overlapping_spans": (
            f"<table>{header}<tr><td>AE</td><td rowspan=2>1</td></tr><tr><td colspan=2>X</td></tr></table>"
        ),
        "blank_rows": f"<table>{header}{first_row}<tr><td colspan=2>&nbsp;</td></tr>{second_row}</table>",
        "spacer_columns": valid.replace("</th><th>", "</th><th></th><th>").replace(
            "</td><td>", "</td><td></td><td>"
        ),
        "header_in_plain_cells": valid.replace("th>", "td>"),
        "repeated_headers": f"<table>{header}{first_row}{header}{second_row}</table>",
    }
    expected = [
        (
            f"{defect}.html",
            index,
            ["Zone", "Rate"],
            [zone, "1"],
            [] if defect == "sound" else [defect],
        )
        for defect in pages
        for index, zone in enumerate(["AE", "X"])
    ]
    assert_rows(
        recover_rows(make_pages_df(spark, nothing="<p>no table</p>", **pages)), expected
    )


def test_recovery_leaves_well_formed_pages_unchanged(spark, data_dir):
    reference_tables = read_page_tables(data_dir)
    valid_rows = (
        queries.recover_malformed_tables(spark, data_dir)
        .where("size(repairs) = 0")
        .drop("repairs")
        .collect()
    )
    expected = [
        (
            source,
            index,
            reference_tables[source].names(),
            [cast_cell(cell, "string") for cell in row],
        )
        for source in {row.source for row in valid_rows}
        for index, row in enumerate(reference_tables[source].data)
    ]
    assert valid_rows
    assert_rows(valid_rows, expected)
