"""Carrying out download plans against a mirror of the publisher's files.

A plan runs in entry order, stops at its first failure, and later entries see its earlier downloads. All of that
follows from digests and names alone, so every entry's outcome is worked out first, in parallel, and then each file is
copied once, in its final version. Order only matters within one plan, whose size is that of a single input row.

A *mirror* is either a table of ``url``, ``http_status`` and ``content``, or the file set of a folder that holds what
``https://HOST/PATH`` serves as ``HOST/PATH``. The files of a folder are streamed, and may have any size.
"""

import functools
import itertools
import posixpath
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from floodrate.functions.digests import digest_chunks
from floodrate.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from floodrate.plans.landing.audit import (
    audit_entries,
    hash_listed_files,
    prefilter_files,
)
from floodrate.sources.folders import (
    TASK_BYTES,
    Folder,
    estimate_io_cost,
    get_parent_folders,
    estimate_task_count,
)
from floodrate.sources.paths import qualify_path
from floodrate.workspace import reliable_checkpoint

FAILURE_STATUSES = ("fetch_failed", "mismatch")
FETCHED_STATUSES = ("downloaded", "mismatch")

# Every copy is read back and compared with the mirror under this algorithm, whatever its plan lists.
COPY_CHECKSUM_ALGORITHM = "sha256"

_ENTRY_KEY = ["manifest_id", "entry_index"]
_ENTRY_COLUMNS = [
    *_ENTRY_KEY,
    "name",
    "filename",
    "target",
    "url",
    "expected",
    "algorithm",
]


def per_plan_path() -> Column:
    """Where an entry's download lies if every plan has a folder of its own."""
    return concat_ws("/", "manifest_id", "filename")


def check_mirror(entries: DataFrame, mirror: DataFrame) -> DataFrame:
    """Per entry, how what the mirror serves compares with its checksum, in the terms of ``audit.audit_entries``."""
    audited = audit_entries(
        entries.withColumn("filename", _mirror_filename(mirror)),
        _available_mirror_files(mirror),
    )
    return audited.withColumnRenamed("filename", "url").drop(
        "present", "needs_download"
    )


def plan_downloads(
    entries: DataFrame,
    files: DataFrame,
    mirror: DataFrame,
    folder: str,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Each entry's ``status``, ``bytes_written`` and ``problem``, with the ``fetched`` digests of what it downloads.

    An entry is to be stored in ``folder`` under its ``target``; if no file can be, it counts as 'fetch_failed'. Every
    plan starts from the landed ``files``, overlaid with the targets in the file set ``earlier``.
    """
    same_file = Window.partitionBy("manifest_id", "filename")
    held = col("held")
    expected = col("expected")
    satisfied = held.isNotNull() & (
        expected.isNull() | held[col("algorithm")].eqNullSafe(expected)
    )
    facts_of_file = {
        "settled": bool_and(satisfied).over(same_file),
        "algorithms": array_append(
            collect_set("algorithm").over(same_file), COPY_CHECKSUM_ALGORITHM
        ),
    }
    entries = reliable_checkpoint(
        _with_existing_digests(entries, files, earlier).withColumns(facts_of_file)
    )
    # A file that satisfies all of a plan's entries for it is never fetched, so their order does not matter.
    settled = entries.where("settled").select(
        *_ENTRY_COLUMNS, lit("cached").alias("status")
    )
    unsettled = _with_status(
        _with_fetched_digests(entries.where("not settled"), mirror), folder
    )
    return _skip_after_first_failure(
        unsettled.unionByName(settled, allowMissingColumns=True)
    )


def reject_nested_targets(planned: DataFrame) -> DataFrame:
    """For plans that share a folder: fail each download that would lie below the file of another."""
    fetches = planned.where(col("status").isin(*FETCHED_STATUSES))
    above = "transform(sequence(1, regexp_count(target, '/')), depth -> substring_index(target, '/', depth))"
    below = fetches.where("contains(target, '/')").select(
        *_ENTRY_KEY, explode(expr(above)).alias("target")
    )
    nested = (
        below.join(fetches, "target", "left_semi")
        .select(*_ENTRY_KEY, lit(True).alias("nested"))
        .distinct()
    )
    failure = {
        "status": lit("fetch_failed"),
        "problem": format_string("'%s' lies below a file", "target"),
    }
    failed = {
        name: when(col("nested"), value).otherwise(col(name))
        for name, value in failure.items()
    }
    return _skip_after_first_failure(
        planned.join(nested, _ENTRY_KEY, "left").withColumns(failed).drop("nested")
    )


def copy_downloads(planned: DataFrame, mirror: DataFrame, folder: str) -> DataFrame:
    """Write the last download of each target, and return the written files as a file set with their ``manifest_id``.

    A file appears under its name only once it is whole. Of a mirror table, only the wanted rows are shuffled.
    """
    location = qualify_path(planned.sparkSession, folder)
    source = _mirror_filename(mirror).alias("filename")
    size = col("bytes_written").alias("size_bytes")
    digest = col("fetched")[COPY_CHECKSUM_ALGORITHM].alias("digest")
    last = F.max(struct(*_ENTRY_KEY, source, size, digest)).alias("last")
    targets = reliable_checkpoint(
        planned.where(col("status").isin(*FETCHED_STATUSES))
        .groupBy("target")
        .agg(last)
        .select("target", "last.*")
    )
    if targets.isEmpty():
        return targets.select(
            col("target").alias("filename"),
            "size_bytes",
            "manifest_id",
            lit("").alias("folder"),
        )
    served = prefilter_files(_available_mirror_files(mirror), targets).drop(
        "size_bytes"
    )
    popular = find_hot_keys(targets, ["filename"], estimate_io_cost(), TASK_BYTES)
    copies = salted_lookup_join(
        targets,
        served,
        ["filename"],
        popular,
        ["target"],
        tasks=estimate_task_count(targets),
    )

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder_at = functools.cache(Folder)
        for batch in batches:
            for copy in batch.to_pylist():
                chunks = (
                    [copy["content"]]
                    if "content" in copy
                    else folder_at(copy["folder"]).chunks(copy["filename"])
                )
                _write_and_verify(
                    folder_at(location), copy["target"], chunks, copy["digest"]
                )
            yield batch.select(["target", "size_bytes", "manifest_id"]).rename_columns(
                {"target": "filename"}
            )

    written = reliable_checkpoint(
        copies.mapInArrow(
            copy_batches, "filename string, size_bytes bigint, manifest_id bigint"
        )
    )
    return written.withColumn("folder", lit(location))


def _available_mirror_files(mirror: DataFrame) -> DataFrame:
    if "url" not in mirror.columns:
        return mirror
    return mirror.where("http_status = 200 and content is not null").selectExpr(
        "url AS filename", "content"
    )


def _mirror_filename(mirror: DataFrame) -> Column:
    """The name of an entry's ``url`` among the ``_served_files``."""
    return (
        col("url")
        if "url" in mirror.columns
        else regexp_replace("url", r"\A[A-Za-z][A-Za-z0-9+.-]*://", "")
    )


def _with_existing_digests(
    entries: DataFrame, files: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    landed = hash_listed_files(entries, files).selectExpr("filename", "digests AS held")
    started = lookup_join(entries, landed, ["filename"], "left")
    if earlier is None:
        return started
    own = hash_listed_files(entries.withColumn("filename", col("target")), earlier)
    resumed = started.join(
        own.selectExpr("filename AS target", "digests"), "target", "left"
    )
    return resumed.withColumn("held", coalesce("digests", "held")).drop("digests")


def _with_fetched_digests(entries: DataFrame, mirror: DataFrame) -> DataFrame:
    """Add the size and digests of what the mirror serves for each entry. Each served file is digested once."""
    requests = entries.select(
        _mirror_filename(mirror).alias("filename"),
        explode("algorithms").alias("algorithm"),
    )
    offers = hash_listed_files(requests, _available_mirror_files(mirror)).toDF(
        "source", "bytes_written", "fetched"
    )
    asking = entries.select(
        *_ENTRY_COLUMNS, "held", _mirror_filename(mirror).alias("source")
    )
    return lookup_join(asking, offers, ["source"], "left").drop("source")


def _with_status(offered: DataFrame, folder: str) -> DataFrame:
    location = qualify_path(offered.sparkSession, folder)
    schema = (
        offered.withColumns(
            dict.fromkeys(["status", "problem"], lit(None).cast("string"))
        )
        .drop("held")
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def walk_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        plans = itertools.groupby(entries, key=lambda entry: entry["manifest_id"])
        for some in itertools.batched(
            (entry for _, plan in plans for entry in _simulate_plan(plan, root)), 10_000
        ):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return (
        offered.repartition("manifest_id")
        .sortWithinPartitions(*_ENTRY_KEY)
        .mapInArrow(walk_plans, schema)
    )


def _simulate_plan(plan: Iterable[dict], folder: Folder) -> Iterator[dict]:
    """Go through one plan's entries, each seeing the files and folders that those before it will have made."""
    files, folders = {}, set()
    for entry in plan:
        target = posixpath.normpath(entry["target"])
        status, problem = _resolve_entry_status(entry, files.get(target, entry["held"]))
        if status in FETCHED_STATUSES:
            collides = target in folders or any(
                above in files for above in get_parent_folders(target)
            )
            obstacle = (
                f"{target!r} collides with an earlier download"
                if collides
                else folder.obstacle(entry["target"])
            )
            status, problem = (
                ("fetch_failed", obstacle) if obstacle else (status, problem)
            )
            files[target] = entry["fetched"]
            folders.update(get_parent_folders(target))
        yield entry | {"status": status, "problem": problem}


def _resolve_entry_status(
    entry: dict, held: list[tuple[str, str]] | None
) -> tuple[str, str | None]:
    algorithm = entry["algorithm"]
    expected = entry["expected"]
    if held is not None and (expected is None or (algorithm, expected) in held):
        return "cached", None
    if entry["fetched"] is None:
        return (
            "fetch_failed",
            f"{entry['filename']}: the mirror does not serve {entry['url']}",
        )
    if algorithm and (found := dict(entry["fetched"])[algorithm]) != expected:
        return (
            "mismatch",
            f"{entry['filename']}: expected digest {expected}, found {found}",
        )
    return "downloaded", None


def _skip_after_first_failure(entries: DataFrame) -> DataFrame:
    status = col("status")
    index = col("entry_index")
    first_failure = F.min(when(status.isin(*FAILURE_STATUSES), index)).over(
        Window.partitionBy("manifest_id")
    )
    stopped = entries.withColumn(
        "status", when(index > first_failure, "skipped").otherwise(status)
    )
    written = when(status.isin(*FETCHED_STATUSES), col("bytes_written")).otherwise(0)
    return stopped.withColumns(
        {"bytes_written": written, "problem": when(status != "skipped", col("problem"))}
    )


def _write_and_verify(
    folder: Folder, name: str, chunks: Iterable[bytes], digest: str
) -> None:
    """A failure here is the storage's, so it fails the task, which is then tried again."""
    with folder.create(name) as stream:
        for chunk in chunks:
            stream.write(chunk)
    stored = digest_chunks(folder.chunks(name), [COPY_CHECKSUM_ALGORITHM])[
        COPY_CHECKSUM_ALGORITHM
    ]
    if stored != digest:
        raise OSError(
            f"{name} was damaged in writing: expected {digest}, found {stored}"
        )
