"""Parallel reader for WARC archives of any size, based on validating the chain of record boundaries.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded in a payload. Each
task therefore only emits *candidates*: possible record offsets, each with the offset of its successor. The real records
are those reachable from the start of the file, and are found by pointer jumping. This runs in memory within a split,
and takes about log2(splits per file) joins across splits.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodrate.llm.warc_records import ArchiveSplit, payload_digest, parse_message
from floodrate.operators.joins import lookup_join
from floodrate.sources.folders import TASK_BYTES, Folder, list_files
from floodrate.workspace import reliable_checkpoint

SPLIT_BYTES = 4 << 20

_FILE_KEYS = ["folder", "filename"]
_CANDIDATES_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "filename": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
    | dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64()))
)
_RECORDS_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``.warc`` and ``.warc.gz`` files under ``folder`` as a file set."""
    return list_files(spark, folder).where(col("filename").rlike(r"\.warc(\.gz)?$"))


def read_archives(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read a file set of archives into one row per record. ``.gz`` archives must be compressed per record.

    Returns ``filename``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, all header ``fields``
    keyed by lowercase name, ``payload`` (without any HTTP header), ``payload_bytes`` and ``payload_digest``. A revisit
    record has a null payload and takes its size and digest from its headers; for other records these are computed.

    Empty files have no records. If a record chain breaks before the end of its file, the read fails when ``strict``
    is set, and otherwise returns the records before the break.
    """
    archives = (
        archives.where("size_bytes > 0").select(*_FILE_KEYS, "size_bytes").distinct()
    )
    total_bytes, max_file_bytes = archives.agg(
        zeroifnull(F.sum("size_bytes")), zeroifnull(F.max("size_bytes"))
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / TASK_BYTES),
        archives.sparkSession.sparkContext.defaultParallelism,
    )
    starts = sequence(lit(0), col("size_bytes") - 1, lit(split_bytes))
    splits = archives.withColumn("start", explode(starts)).repartition(
        num_partitions, *_FILE_KEYS, "start"
    )
    splits = splits.select(
        *_FILE_KEYS,
        "start",
        least(col("start") + split_bytes, "size_bytes").alias("end"),
    )

    candidates = reliable_checkpoint(
        splits.mapInArrow(_scan_candidates, from_arrow_schema(_CANDIDATES_SCHEMA))
    )
    entries = _find_reachable_hops(
        _find_split_hops(candidates, split_bytes),
        longest_chain=math.ceil(max_file_bytes / split_bytes),
    )
    verified = candidates.join(entries, [*_FILE_KEYS, "start"]).repartition(
        num_partitions, *_FILE_KEYS, "entry"
    )
    return verified.mapInArrow(
        functools.partial(_read_chains, strict=strict),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, if that record is present in ``records``."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(col("record_id").alias("refers_to"), "payload")
    originals = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    return non_revisits.unionByName(
        lookup_join(revisits, originals, ["refers_to"], "left")
    )


def _find_split_hops(candidates: DataFrame, split_bytes: int) -> DataFrame:
    """Return each offset where a chain enters a split (``entry``) and where it next enters a later one (``jump``)."""
    exits = array_union("exits", array(when(col("start") == 0, col("start"))))
    entries = candidates.select(*_FILE_KEYS, explode(exits).alias("entry")).distinct()
    entries = entries.withColumn("start", col("entry") - col("entry") % split_bytes)
    jump = get("exits", (array_position("offsets", col("entry")) - 1).cast("int"))
    return entries.join(candidates, [*_FILE_KEYS, "start"]).select(
        *_FILE_KEYS, "start", "entry", jump.alias("jump")
    )


def _find_reachable_hops(hops: DataFrame, longest_chain: int) -> DataFrame:
    """Find the hops reachable from offset 0. Each iteration doubles the jump length and the known chain prefix."""
    hops = hops.withColumn("reached", col("entry") == 0)
    for _ in range(max(longest_chain - 1, 0).bit_length()):
        hops = reliable_checkpoint(hops)
        jump_targets = hops.where("reached").select(
            *_FILE_KEYS, col("jump").alias("entry"), lit(True).alias("landed")
        )
        next_hops = hops.select(
            *_FILE_KEYS, col("entry").alias("jump"), col("jump").alias("further")
        )
        hops = hops.join(jump_targets, [*_FILE_KEYS, "entry"], "left").join(
            next_hops, [*_FILE_KEYS, "jump"], "left"
        )
        hops = hops.selectExpr(
            *_FILE_KEYS,
            "start",
            "entry",
            "further AS jump",
            "coalesce(landed, reached) AS reached",
        )
    return hops.where("reached").select(*_FILE_KEYS, "start", "entry")


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, split in _open_splits(batches):
        offsets, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
        tail_indices = _successor_indices(offsets, successors)
        for _ in range(len(tail_indices).bit_length()):
            tail_indices = tail_indices[tail_indices]
        candidates = {
            "offsets": offsets.tolist(),
            "successors": successors.tolist(),
            "exits": successors[tail_indices].tolist(),
        }
        yield pa.RecordBatch.from_pylist([row | candidates], _CANDIDATES_SCHEMA)


def _read_chains(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for row, split in _open_splits(batches):
        offsets, successors = np.array([row["offsets"], row["successors"]], np.int64)
        reached = offsets == row["entry"]
        jumps = _successor_indices(offsets, successors)
        for _ in range(len(jumps).bit_length()):
            reached[jumps[reached]] = True
            jumps = jumps[jumps]
        if (
            strict
            and (end := successors[reached].max(initial=row["entry"])) < row["end"]
        ):
            raise ValueError(f"{row['filename']} has no valid record at byte {end}")
        chain = zip(offsets[reached].tolist(), successors[reached].tolist())
        records = [
            _parse_record(row["filename"], start, *split.record(start, end))
            for start, end in chain
        ]
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, ArchiveSplit]]:
    get_folder = functools.cache(Folder)
    for batch in batches:
        for row in batch.to_pylist():
            with get_folder(row["folder"]).open(row["filename"]) as stream:
                compressed = row["filename"].endswith(".gz")
                yield row, ArchiveSplit(
                    stream, row["start"], row["end"] - row["start"], compressed
                )


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in this split."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _parse_record(
    filename: str, offset: int, fields: dict[str, str], block: bytes
) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = parse_message(block) if is_http else ({}, block)
    if fields.get("warc-type") == "revisit":
        declared_size = http_fields.get("content-length", "")
        declared_digest = fields.get("warc-payload-digest", "")
        payload = None
        size = int(declared_size) if declared_size.isdecimal() else None
        digest = declared_digest.removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "filename": filename,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
