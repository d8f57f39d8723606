"""Write extracted tables that each have their own schema.

A DataFrame has one schema, and starting a Spark job per page or layout would not scale. Instead, tasks write the files
directly from the Arrow arrays typed and cleaned by ``tables.explode_typed_bands``. Each file is written atomically
under a deterministic name derived from its place in the input, so task retries are idempotent.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from floodrate.functions.cells import LABELS
from floodrate.plans.pages.portions import chunk_by_size
from floodrate.plans.pages.tables import PAGE_SUFFIX, VALUE_COLUMNS, explode_typed_bands
from floodrate.sources.folders import Folder, InvalidFilenameError, estimate_task_count
from floodrate.sources.paths import qualify_path
from floodrate.sources.sinks import deduplicate_column_names

_TEXT, _TEXTS = pa.string(), pa.list_(pa.string())
_ARROW_TYPES = {
    "string": _TEXT,
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
_TYPE_NAMES = {arrow_type: name for name, arrow_type in _ARROW_TYPES.items()}

_REPORT_SCHEMA = pa.schema(
    {"source": _TEXT, "status": _TEXT, "reason": _TEXT, "size_bytes": pa.int64()}
)
_LAYOUTS_SCHEMA = pa.schema(
    {
        "path": _TEXT,
        "source": _TEXT,
        "headers": _TEXTS,
        "column_types": _TEXTS,
        "data_rows": pa.int32(),
    }
)
_BANDS_SCHEMA = pa.schema(
    {"source": _TEXT, "first_column": pa.int32(), "names": _TEXTS, "column_type": _TEXT}
    | {
        f"{name}_value": pa.list_(arrow_type)
        for name, arrow_type in _ARROW_TYPES.items()
    }
)
_MAX_BATCH_CELLS = 1_000_000
_MAX_BATCH_BYTES = 4_000_000
_ROW_GROUP_BYTES = 32_000_000

# NumPy formats every double as a fixed-width string of this many bytes.
_FORMATTED_CELL_BYTES = 128


class _Page(NamedTuple):
    """A page's metadata and table data. Columns in the same band share their arrays."""

    facts: dict
    names: list[str]
    columns: list[pa.Array]
    csv_columns: list[pa.Array]


def write_page_files(
    tables: DataFrame, output_dir: str, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Write NAME.parquet and NAME.csv for each page NAME.html in the output of ``extract_typed_tables``.

    Returns a report with each page's ``status``, ``reason`` and CSV ``size_bytes``. Files are written lazily, when
    the report is evaluated. A page with an invalid filename is reported as failed.
    """
    output_path = qualify_path(tables.sparkSession, output_dir)

    def write_page(folder: Folder, page: _Page) -> dict:
        if not page.names:
            return page.facts
        stem = page.facts["source"].removesuffix(PAGE_SUFFIX)
        try:
            with folder.create(f"{stem}.parquet") as stream:
                pq.write_table(pa.table(page.columns, page.names), stream)
            with folder.create(f"{stem}.csv") as stream:
                return page.facts | {
                    "size_bytes": sum(map(stream.write, _iter_csv_chunks(page)))
                }
        except InvalidFilenameError as error:
            return page.facts | {"status": "failed", "reason": str(error)}

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(output_path)
        for report_rows in itertools.batched(
            (write_page(folder, page) for page in _iter_pages(batches, with_csv=True)),
            1_000,
        ):
            yield pa.RecordBatch.from_pylist(report_rows, _REPORT_SCHEMA)

    return explode_typed_bands(tables, "status", "reason", labels=labels).mapInArrow(
        write_batches, from_arrow_schema(_REPORT_SCHEMA)
    )


def read_page_files(report: DataFrame, output_dir: str) -> DataFrame:
    """Read the Parquet files of a report's converted pages into the ``tables.explode_typed_bands`` format."""
    output_path = qualify_path(report.sparkSession, output_dir)

    def read_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.Array]]:
        folder = Folder(output_path)
        for source in (
            source for batch in batches for source in batch["source"].to_pylist()
        ):
            with folder.open(f"{source.removesuffix(PAGE_SUFFIX)}.parquet") as stream:
                parquet_file = pq.ParquetFile(stream)
                for column_index, field in enumerate(parquet_file.schema_arrow):
                    band = {
                        "first_column": column_index,
                        "names": [field.name],
                        "column_type": _TYPE_NAMES[field.type],
                    }
                    yield {"source": source, **band}, parquet_file.reader.read_column(
                        column_index
                    ).combine_chunks()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            read_columns(batches), lambda column: _size(column[1]), _MAX_BATCH_BYTES
        ):
            bands, arrays = zip(*chunk)
            values = {
                f"{name}_value": _lists_of_type(arrays, kind)
                for name, kind in _ARROW_TYPES.items()
            }
            yield pa.record_batch(
                {key: [band[key] for band in bands] for key in bands[0]} | values,
                _BANDS_SCHEMA,
            )

    converted = report.where(col("status") == "converted")
    repartitioned = converted.select("source").repartition(
        estimate_task_count(converted), "source"
    )
    return repartitioned.mapInArrow(read_batches, from_arrow_schema(_BANDS_SCHEMA))


def write_layout_tables(tables: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet table per layout into a new folder, and return each page with its layout's ``path``.

    Each task writes one part file per layout in its partition, which avoids a shuffle and skew from the most common
    layout. Rows start with ``source`` and ``row_index``. Files are written lazily, when the result is evaluated.
    """
    output_path = qualify_path(tables.sparkSession, output_dir)

    def build_layout_record(page: _Page) -> dict:
        column_types = [_TYPE_NAMES[column.type] for column in page.columns]
        return page.facts | {
            "path": f"{output_path}/{page.facts['layout']}",
            "headers": page.names,
            "column_types": column_types,
        }

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(output_path)
        part_filename = f"part-{TaskContext.get().partitionId():05}.parquet"
        for layout_id, pages in itertools.groupby(
            _iter_pages(batches, with_csv=False), key=lambda page: page.facts["layout"]
        ):
            first_page = next(pages)
            with folder.create(
                f"{layout_id}/{part_filename}"
            ) as stream, pq.ParquetWriter(
                stream, _to_indexed_table(first_page).schema
            ) as writer:
                for chunk in chunk_by_size(
                    itertools.chain([first_page], pages), _page_size, _ROW_GROUP_BYTES
                ):
                    writer.write_table(pa.concat_tables(map(_to_indexed_table, chunk)))
                    yield pa.RecordBatch.from_pylist(
                        [build_layout_record(page) for page in chunk], _LAYOUTS_SCHEMA
                    )

    layout_hash = sha2(to_json(F.array("headers", "column_types")), 256)
    bands = explode_typed_bands(
        tables.where("status = 'converted'").withColumn("layout", layout_hash),
        "layout",
        "data_rows",
    )
    sorted_bands = bands.sortWithinPartitions("layout", "source", "first_column")
    return sorted_bands.mapInArrow(write_batches, from_arrow_schema(_LAYOUTS_SCHEMA))


def _iter_pages(batches: Iterator[pa.RecordBatch], with_csv: bool) -> Iterator[_Page]:
    """Reassemble consecutive ``explode_typed_bands`` rows into pages, keeping the values in Arrow buffers."""
    page = None
    for batch in _rebatch_bands(batches):
        values = {name: batch[f"{name}_value"] for name in _ARROW_TYPES}
        csv_fields = (
            {name: _csv_lists(lists) for name, lists in values.items()}
            if with_csv
            else values
        )
        for row_index, band in enumerate(batch.drop_columns(VALUE_COLUMNS).to_pylist()):
            if not band["first_column"]:
                yield from [page] if page else []
                page = _Page(band, [], [], [])
            if names := band["names"]:
                page.names.extend(names)
                page.columns.extend(
                    [values[band["column_type"]][row_index].values] * len(names)
                )
                page.csv_columns.extend(
                    [csv_fields[band["column_type"]][row_index].values] * len(names)
                )
    yield from [page] if page else []


def _rebatch_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy ``explode_typed_bands`` rows into batches that stay small when their values are formatted as strings."""
    for batch in batches:
        cell_counts = sum(
            batch[column].value_lengths().fill_null(0).to_numpy().astype(np.int64)
            for column in VALUE_COLUMNS
        )
        lengths = pc.binary_length(batch["string_value"].flatten()).fill_null(0)
        text_bytes = np.bincount(
            batch["string_value"].value_parent_indices(), lengths, len(batch)
        )
        for row_indices in chunk_by_size(
            range(len(batch)),
            (text_bytes + cell_counts * _FORMATTED_CELL_BYTES).item,
            _MAX_BATCH_BYTES,
        ):
            yield batch.take(row_indices)


def _size(values: pa.Array) -> int:
    """Estimate a column's size in bytes, adding per-cell overhead because booleans and nulls take almost no space."""
    return values.nbytes + 8 * len(values)


def _page_size(page: _Page) -> int:
    return sum(map(_size, page.columns))


def _lists_of_type(arrays: Sequence[pa.Array], kind: pa.DataType) -> pa.ListArray:
    """Return one list per array: its values if its type is ``kind``, otherwise an empty list."""
    offsets = np.cumsum(
        [0, *(len(array) * (array.type == kind) for array in arrays)], dtype=np.int32
    )
    items = pa.chunked_array([array for array in arrays if array.type == kind], kind)
    return pa.ListArray.from_arrays(offsets, items.combine_chunks())


def _to_indexed_table(page: _Page) -> pa.Table:
    row_indices = np.arange(page.facts["data_rows"], dtype=np.int32)
    columns = [
        pa.repeat(page.facts["source"], len(row_indices)),
        row_indices,
        *page.columns,
    ]
    return pa.table(
        columns, deduplicate_column_names(["source", "row_index", *page.names])
    )


def _iter_csv_chunks(page: _Page) -> Iterator[pa.Buffer]:
    header = _format_csv_fields(pa.array(page.names))
    yield _join_csv_lines(
        [header.slice(column_index, 1) for column_index in range(len(header))]
    )
    rows_per_chunk = _MAX_BATCH_CELLS // len(header) + 1
    for start in range(0, len(page.columns[0]), rows_per_chunk):
        yield _join_csv_lines(
            [fields.slice(start, rows_per_chunk) for fields in page.csv_columns]
        )


def _join_csv_lines(columns: list[pa.Array]) -> pa.Buffer:
    lines = pc.binary_join_element_wise(*columns, ",")
    if len(columns) == 1:
        # Quote empty values because CSV readers skip blank lines.
        lines = pc.if_else(pc.equal(lines, ""), '""', lines)
    padded_lines = pa.concat_arrays([lines, pa.array([""])])
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(padded_lines)], padded_lines), "\n"
    )[0].as_buffer()


def _csv_lists(lists: pa.ListArray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets, _format_csv_fields(lists.values))


def _format_csv_fields(values: pa.Array) -> pa.Array:
    """Format values as CSV fields the way pandas does, so whole-number doubles are still read back as doubles."""
    if values.type == _TEXT:
        quoted = pc.binary_join_element_wise(
            '"', pc.replace_substring(values, '"', '""'), '"', ""
        )
        values = pc.if_else(
            pc.match_substring_regex(values, '[",\r\n]'), quoted, values
        )
    elif values.type == pa.float64():
        numbers = values.to_numpy(zero_copy_only=False)
        # Arrow returns a ChunkedArray instead of an Array when the strings exceed 16 MB.
        values = pa.chunked_array(
            pa.array(numbers.astype(str), _TEXT, mask=np.isnan(numbers))
        ).combine_chunks()
    elif values.type == pa.bool_():
        values = pc.if_else(values, "True", "False")
    return values.cast(_TEXT).fill_null("")
