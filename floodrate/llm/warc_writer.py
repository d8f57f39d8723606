"""WARC writer for web pages, with payload deduplication."""

import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
)

from floodrate.llm.batches import split_batches_by_bytes
from floodrate.llm.warc_records import (
    serialize_header,
    payload_digest,
    serialize_record,
)
from floodrate.operators.joins import join_group_summary
from floodrate.sources.folders import Folder
from floodrate.sources.paths import qualify_path
from floodrate.workspace import reliable_checkpoint

# WARC extension fields for the page ID, and for the ID of the page that a revisit refers to.
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_min_bytes: int = 0,
    compress: bool = True,
    captured: datetime | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``), and return the archives as a file set.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the smallest ``page_id`` (nulls last,
    ties broken by URL) becomes a response record and the others become revisit records. Exact duplicate rows produce
    identical records. Null html is treated as empty, and a missing URL as ``about:blank``. Empty input writes nothing.

    Each task writes one archive atomically, so a retried task simply overwrites its file.
    Archives from earlier runs are not removed; use a separate folder for each run.
    """
    output_path = qualify_path(pages.sparkSession, folder)
    suffix = ".warc.gz" if compress else ".warc"
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in split_batches_by_bytes(batches, "payload")
            for page in batch.to_pylist()
        )
        if first_row := next(rows, None):
            filename = f"pages-{TaskContext.get().partitionId():06d}{suffix}"
            size_bytes = 0
            with Folder(output_path).create(filename) as stream:
                for page in itertools.chain([first_row], rows):
                    size_bytes += stream.write(
                        serialize_record(*_build_record(page, date), compress)
                    )
            yield pa.record_batch(
                {
                    "folder": [output_path],
                    "filename": [filename],
                    "size_bytes": [size_bytes],
                }
            )

    pages_with_originals = _join_original_pages(pages, revisit_min_bytes)
    return reliable_checkpoint(
        pages_with_originals.mapInArrow(
            write_partition, "folder string, filename string, size_bytes long"
        )
    )


def _join_original_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Join duplicate pages to their original by payload SHA-256, since SHA-1 collisions exist on the web."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("hash"),
    )
    first_page = F.min(struct(col("page_id").isNull(), "page_id", "url"))
    groups = hashed_pages.filter(length("payload") >= min_bytes).groupBy("hash")
    originals = groups.agg(
        first_page["page_id"].alias("original_id"),
        first_page["url"].alias("original_url"),
        count("*").alias("copies"),
    )
    return join_group_summary(
        hashed_pages,
        originals.filter("copies > 1"),
        ["hash"],
        "copies",
        ["page_id", "url"],
        how="left",
    )


def _build_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    page_key = (page["page_id"], page["url"])
    original_key = (page["original_id"], page["original_url"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(*page_key, page["hash"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_header = serialize_header("HTTP/1.1 200 OK", http_fields)
    if not page["copies"] or page_key == original_key:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original_key, page["hash"], date),
        "WARC-Refers-To-Target-URI": _escape_url(page["original_url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: page["original_id"],
    }
    return fields | revisit_fields, http_header


def _record_id(page_id: int | None, url: str, payload_hash: bytes, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {payload_hash.hex()} {date}').urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode a URL so that an embedded line break cannot terminate its header field."""
    return quote(url, safe=string.punctuation)
