"""A task's Python memory usage must not grow with the number of pages it processes. All markup is synthetic."""

import weakref

import pyarrow.parquet as pq
import pytest

from floodrate.plans.pages import jobs, outputs, queries, tables
from floodrate.plans.pages.markup import tables_in
from floodrate.plans.steps import queries as steps
from floodrate.sources.tables import read_table
from tests.tables import write_tables

NUM_PAGES = 120


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory):
    """Write 12 MB of versions of a single-field data dictionary, each with a different field type."""
    prefix = f"<table><tr><th>Name<th>Description<th>Type<tr><td>Name zone<td>{'x' * 100_000}<td>"
    pages = [
        {"source": f"zones.v{n + 1}.html", "html": f"{prefix}text{n}</table>"}
        for n in range(NUM_PAGES)
    ]
    return write_tables(tmp_path_factory.mktemp("long-pages"), html_pages=pages)


@pytest.fixture
def parsed_within_a_megabyte(spark, monkeypatch):
    """Count the pages parsed while their task retains parsed cells for at most 1 MB of markup."""
    page_count = spark.sparkContext.accumulator(0)
    tracked_refs = []

    class WeakReferenceableList(list):
        """Unlike a plain list, this can be weakly referenced."""

    def parse_and_track(page, lenient):
        parsed_tables = WeakReferenceableList(tables_in(page, lenient))
        tracked_refs.append((weakref.ref(parsed_tables), len(page)))
        page_count.add(
            int(
                sum(size for ref, size in tracked_refs if ref() is not None)
                <= 1_000_000
            )
        )
        return parsed_tables

    monkeypatch.setattr(tables, "tables_in", parse_and_track)
    return page_count


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.html_page_status, NUM_PAGES),
        (queries.refresh_field_dictionaries, NUM_PAGES),
        (queries.html_label_cleanup, NUM_PAGES),
        (steps.extract_first_table, NUM_PAGES),
        (queries.dictionary_version_changes, NUM_PAGES - 1),
        (queries.html_column_types, 3 * NUM_PAGES),
        (queries.html_table_grid, 6 * NUM_PAGES),
        (queries.html_column_headers, 3 * NUM_PAGES),
        (steps.strip_label_prefix, 3 * NUM_PAGES),
        (queries.recover_malformed_tables, NUM_PAGES),
        (queries.convert_html_tables, 3 * NUM_PAGES),
    ],
)
def test_pages_are_parsed_in_bounded_batches(
    spark, long_pages_dir, parsed_within_a_megabyte, query, rows
):
    assert len(query(spark, long_pages_dir).collect()) == rows
    assert parsed_within_a_megabyte.value == NUM_PAGES


def test_long_strings_round_trip_in_bounded_batches(spark, tmp_path, monkeypatch):
    cells_written = spark.sparkContext.accumulator(0)
    cells_read = spark.sparkContext.accumulator(0)

    def track_small_batch_cells(make_lists, cell_count):
        def wrapper(*args):
            lists = make_lists(*args)
            cell_count.add(len(lists.values) * (lists.nbytes <= 5_000_000))
            return lists

        return wrapper

    monkeypatch.setattr(
        outputs,
        "_csv_lists",
        track_small_batch_cells(outputs._csv_lists, cells_written),
    )
    monkeypatch.setattr(
        outputs,
        "_lists_of_type",
        track_small_batch_cells(outputs._lists_of_type, cells_read),
    )
    pages = [
        {"source": f"{n}.html", "html": "<table><tr>" + f"<td>{'x' * 100_000}" * 3}
        for n in range(NUM_PAGES)
    ]
    cells_df = queries.convert_html_tables(
        spark, write_tables(tmp_path, html_pages=pages)
    )
    assert (
        cells_df.filter("string_value = repeat('x', 100000)").count() == 3 * NUM_PAGES
    )
    assert (cells_written.value, cells_read.value) == (3 * NUM_PAGES, 3 * NUM_PAGES)


def test_layout_row_groups_are_bounded_by_byte_size(
    spark, long_pages_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_ROW_GROUP_BYTES", 1_000_000)
    jobs.combine_by_layout(
        read_table(spark, long_pages_dir, "html_pages"), str(tmp_path)
    )
    file_metadata = [
        pq.read_metadata(path)
        for path in (tmp_path / "layout_tables").rglob("*.parquet")
    ]
    row_counts = [
        metadata.row_group(i).num_rows
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert sum(row_counts) == NUM_PAGES and max(row_counts) == 10


def test_million_row_double_column_is_written_without_truncation(spark, tmp_path):
    page = "<table><tr><td rowspan=1000000>0.1234567890123456" + "<tr>" * 999_999
    jobs.convert_pages(
        spark.createDataFrame([("tall.html", page)], "source string, html string"),
        str(tmp_path),
    )
    assert (tmp_path / "tall.csv").read_text().splitlines() == [
        "0",
        *["0.1234567890123456"] * 1_000_000,
    ]
