"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from floodrate.llm import queries, sql
from floodrate.llm.warc_reader import find_archives, read_archives, resolve_revisits
from floodrate.llm.warc_writer import write_archives
from tests.compare import assert_rows
from tests.llm.samples import assert_matches_sql, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(uri: str, block: bytes, compressed: bool) -> bytes:
    """Build a WARC resource record. Uses gzip level 0 so that records embedded in its block appear verbatim."""
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {uri}\r\ncontent-length: {len(block)}\r\n\r\n"
    record = header.encode() + block + b"\r\n\r\n"
    return gzip.compress(record, compresslevel=0) if compressed else record


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        sql.ARCHIVED_PAGES,
        sample_dir,
        "pages",
    )


def test_archive_is_valid_gzip_with_standard_warc_records(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(page_id, "http://a.example/é", "<p>é</p>") for page_id in (1, 2)],
        PAGES_SCHEMA,
    )
    write_archives(
        pages_df.coalesce(1), str(tmp_path), captured=datetime(2024, 5, 6, tzinfo=UTC)
    )
    (archive,) = tmp_path.iterdir()
    _, response, revisit = (
        gzip.decompress(archive.read_bytes()).decode().split("WARC/1.1\r\n")
    )
    header, block = response.split("\r\n\r\n", 1)
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n"
    fields = dict(line.split(": ", 1) for line in header.split("\r\n"))
    assert block == f"{http_header}<p>é</p>\r\n\r\n" and fields[
        "Content-Length"
    ] == str(len(http_header) + 9)
    assert (fields["WARC-Date"], fields["WARC-Target-URI"]) == (
        "2024-05-06T00:00:00Z",
        "http://a.example/%C3%A9",
    )
    assert (
        f"WARC-Refers-To: {fields['WARC-Record-ID']}\r\n" in revisit
        and revisit.endswith(f"{http_header}\r\n\r\n")
    )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_and_very_long_pages_round_trip(spark, tmp_path, compress):
    long_text = prose(200_000, seed=4)
    embedded_record = make_resource_record(
        "inner", b"no record", compressed=False
    ).decode()
    rows = [
        (3, "u", "same"),
        (1, None, "same"),
        (None, "", "same"),
        (4, "a\r\nWARC-Type: x", None),
        (5, "u", ""),
    ]
    rows += [
        (6, "u" * 9_000, embedded_record),
        (7, "u", long_text),
        (8, "u", long_text),
        (9, "u", "twice"),
        (9, "u", "twice"),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    records_df = resolve_revisits(
        read_archives(
            write_archives(pages_df, str(tmp_path), compress=compress), 200_000
        )
    )
    actual_df = records_df.selectExpr(
        "bigint(fields['warc-page-id'])",
        "string(payload)",
        "payload_bytes",
        "bigint(fields['warc-refers-to-page-id'])",
    )
    original_ids = {3: 1, None: 1, 5: 4, 8: 7}
    assert_rows(
        actual_df,
        [
            (page_id, html or "", len(html or ""), original_ids.get(page_id))
            for page_id, _, html in rows
        ],
    )


def test_payloads_below_revisit_min_bytes_are_not_deduplicated(
    spark, tmp_path, as_if_large
):
    pages_df = spark.createDataFrame(
        [
            (page_id, "u", html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
        PAGES_SCHEMA,
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), revisit_min_bytes=3)
    )
    expected = [(2, "response"), (2, "response"), (3, "response"), (3, "revisit")]
    assert_rows(records_df.select("payload_bytes", "record_type"), expected)


@pytest.mark.parametrize("split_bytes", [37, 1_000, 1 << 20])
def test_records_embedded_in_payloads_are_ignored_for_any_split_size(
    spark, tmp_path, split_bytes
):
    rng, expected = random.Random(0), []
    for filename, compressed in (("a.warc", False), ("b.warc.gz", True)):
        embedded = [
            b"".join(
                make_resource_record("inner", b"x" * 30, compressed)
                for _ in range(count)
            )
            for count in range(12)
        ]
        # Without its trailing CRLFs, an uncompressed embedded record appears to end exactly where the outer one does.
        blocks = [
            *embedded,
            embedded[1][:-4],
            b"WARC/1.0\r\nContent-Length: 999999\r\n\r\n",
            b"\x1f\x8b\x08 no gzip",
        ]
        rng.shuffle(blocks)
        records = (
            make_resource_record(str(index), block, compressed)
            for index, block in enumerate(blocks)
        )
        (tmp_path / filename).write_bytes(b"".join(records))
        expected += [
            (filename, str(index), block) for index, block in enumerate(blocks)
        ]
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    actual = read_archives(find_archives(spark, str(tmp_path)), split_bytes).collect()
    assert_rows(
        [(row.filename, row.url, bytes(row.payload)) for row in actual], expected
    )


def test_truncated_record_raises_if_strict_else_returns_preceding_records(
    spark, tmp_path
):
    first, second, third = (
        make_resource_record(uri, b"x" * 100, compressed=True) for uri in "abc"
    )
    (tmp_path / "cut.warc.gz").write_bytes(first + second[:-9] + third)
    archives = find_archives(spark, str(tmp_path))
    assert_rows(read_archives(archives, 300, strict=False).select("url"), [("a",)])
    with pytest.raises(
        PythonException, match=f"cut.warc.gz has no valid record at byte {len(first)}"
    ):
        read_archives(archives, 300).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_archives(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
