"""Distributed listing, reading and writing of raw files on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and load each file fully into
memory. An audit must see every file and handle any file size, so tasks open the files directly.

A *file set* is a DataFrame with one row per ``filename`` and either a ``content`` column with the file's bytes or a
``folder`` column with its location, as returned by ``list_files``. The ``with_`` functions accept both forms.
"""

import errno
import functools
import itertools
import math
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, length, lit, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodrate.functions.digests import (
    ARROW_DIGESTS_TYPE,
    DIGESTS_TYPE,
    digest_chunks,
    compute_digests,
)
from floodrate.sources.paths import is_folder, qualify_path
from floodrate.workspace import reliable_checkpoint

CHUNK_BYTES = 4 << 20

# Target bytes per task, and the estimated cost of opening a file, expressed in bytes.
TASK_BYTES = 128 << 20
FILE_OPEN_COST_BYTES = 64 << 10

_LISTING_SCHEMA = (
    "filename string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_LISTING_BATCH_ROWS = 10_000

# Common file system limits, leaving headroom for the temporary filename used during writes.
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 4_000

# Matches temporary files that are still being written or were left behind by a lost task.
_PARTIAL_FILE_PATTERN = r"(\A|/)\.[0-9a-f]{32}\.partial\z"

# Errors caused by an invalid filename. Any other error is a storage failure and fails the task so Spark retries it.
_INVALID_FILENAME_ERRNOS = {
    errno.EBUSY,
    errno.EEXIST,
    errno.EINVAL,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.ENOTEMPTY,
}


class InvalidFilenameError(ValueError):
    """Non-retryable error raised when a file cannot be written under the given name."""


class Folder:
    """Executor-side access to the files under a fully qualified folder path."""

    def __init__(self, location: str):
        scheme, _, path = location.partition(":")
        if scheme == "file":
            self.file_system = fs.LocalFileSystem()
            self.root = path
        else:
            self.file_system, self.root = fs.FileSystem.from_uri(
                f"s3:{path}" if scheme == "s3a" else location
            )

    def entries(self, subfolder: str) -> Iterator[list[fs.FileInfo]]:
        """Yield the files and folders directly inside ``subfolder`` in batches of bounded size.

        Mounted folders are scanned incrementally. For other file systems, Arrow returns the full listing at once.
        """
        if self._is_mounted():
            paths = itertools.batched(
                (entry.path for entry in os.scandir(self._path(subfolder))),
                _LISTING_BATCH_ROWS,
            )
            batches = map(self.file_system.get_file_info, paths)
        else:
            listing = self.file_system.get_file_info(
                fs.FileSelector(self._path(subfolder))
            )
            batches = itertools.batched(listing, _LISTING_BATCH_ROWS)
        for batch in batches:
            yield [
                entry
                for entry in batch
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]

    def obstacle(self, filename: str) -> str | None:
        """Return the reason ``filename`` cannot currently be written to this folder, or None if it is valid."""
        try:
            paths = [
                self._path(path) for path in (filename, *get_parent_folders(filename))
            ]
        except InvalidFilenameError as error:
            return str(error)
        max_part_bytes = max(len(part.encode()) for part in filename.split("/"))
        if max_part_bytes > _MAX_NAME_BYTES or len(paths[0].encode()) > _MAX_PATH_BYTES:
            return f"{filename!r} is too long for a file name"
        target, *parents = self.file_system.get_file_info(paths)
        if (
            posixpath.basename(filename) in ("", ".")
            or target.type == fs.FileType.Directory
        ):
            return f"{filename!r} names a folder"
        return (
            f"{filename!r} lies below a file"
            if any(entry.is_file for entry in parents)
            else None
        )

    def open(self, filename: str) -> pa.NativeFile:
        """Open a file for binary reading."""
        return self.file_system.open_input_file(self._path(filename))

    def mapped(self, filename: str) -> pa.Buffer:
        """Return a file as a random-access buffer: memory-mapped if the folder is mounted, otherwise downloaded."""
        with (
            pa.memory_map(self._path(filename))
            if self._is_mounted()
            else self.open(filename)
        ) as stream:
            return stream.read_buffer()

    def chunks(self, filename: str) -> Iterator[bytes]:
        """Yield a file's contents in chunks of at most ``CHUNK_BYTES``."""
        with self.open(filename) as stream:
            while chunk := stream.read(min(CHUNK_BYTES, stream.size())):
                yield chunk

    @contextmanager
    def create(self, filename: str) -> Iterator[pa.NativeFile]:
        """Write ``filename`` atomically through a temporary file. A retried task safely overwrites it."""
        target = self._path(filename)
        parent = posixpath.dirname(target)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.partial")
        try:
            self.file_system.create_dir(parent)
            with self.file_system.open_output_stream(
                temp_path, compression=None
            ) as stream:
                yield stream
            self.file_system.move(temp_path, target)
        except BaseException as error:
            with suppress(OSError):
                self.file_system.delete_file(temp_path)
            if isinstance(error, OSError) and error.errno in _INVALID_FILENAME_ERRNOS:
                raise InvalidFilenameError(
                    f"{filename!r} cannot be written: {os.strerror(error.errno)}"
                ) from error
            raise

    def _is_mounted(self) -> bool:
        return isinstance(self.file_system, fs.LocalFileSystem)

    def _path(self, relative_path: str) -> str:
        if (
            relative_path.startswith("/")
            or ".." in relative_path.split("/")
            or "\0" in relative_path
        ):
            raise InvalidFilenameError(
                f"{relative_path!r} is no path within the folder"
            )
        return posixpath.join(self.root, relative_path)


def get_parent_folders(relative_path: str) -> list[str]:
    """Return all parent folders of a relative path, outermost first."""
    return list(
        itertools.accumulate(
            posixpath.normpath(relative_path).split("/")[:-1], posixpath.join
        )
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List ``folder`` as a file set: ``filename`` (relative), ``size_bytes``, ``modified_at`` (UTC) and ``folder``.

    Subfolders at the same depth are listed in parallel. The listing is checkpointed, so all downstream steps see the
    same files. A missing folder raises ``FileNotFoundError``; an empty folder returns no rows.
    """
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    location = qualify_path(spark, folder)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        for batch in batches:
            for subfolder in batch["filename"].to_pylist():
                yield from (
                    _build_listing_batch(subfolder, entries)
                    for entries in root.entries(subfolder)
                )

    levels = [
        reliable_checkpoint(
            spark.sql("SELECT '' AS filename").mapInArrow(
                list_subfolders, _LISTING_SCHEMA
            )
        )
    ]
    while recursive and not (subfolders := levels[-1].where("is_folder")).isEmpty():
        levels.append(
            reliable_checkpoint(
                _repartition_files(subfolders).mapInArrow(
                    list_subfolders, _LISTING_SCHEMA
                )
            )
        )
    files = (
        functools.reduce(DataFrame.union, levels)
        .where("not is_folder")
        .drop("is_folder")
    )
    return files.where(~col("filename").rlike(_PARTIAL_FILE_PATTERN)).withColumn(
        "folder", lit(location)
    )


def with_sizes(files: DataFrame) -> DataFrame:
    """Ensure the file set has a ``size_bytes`` column."""
    return (
        files.withColumn("size_bytes", length("content").cast("long"))
        if "content" in files.columns
        else files
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Replace the array of supported ``algorithms`` with a ``digests`` map. Files in storage are read in chunks."""
    if "content" in files.columns:
        return files.withColumn(
            "digests", compute_digests(col("content"), col("algorithms"))
        ).drop("algorithms")
    digest_udf = arrow_udf(_digest_files, DIGESTS_TYPE).asNondeterministic()
    return (
        _repartition_files(files)
        .withColumn("digests", digest_udf("folder", "filename", "algorithms"))
        .drop("algorithms")
    )


def with_content(files: DataFrame) -> DataFrame:
    """Ensure the file set has a binary ``content`` column. Filter first to avoid reading unneeded files."""
    if "content" in files.columns:
        return files
    return read_file_chunks(
        files, lambda stream: [{"content": stream.read()}], "content binary"
    )


def read_file_chunks(
    files: DataFrame, reader: Callable[[pa.NativeFile], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``reader`` to each listed file and return one row per chunk, adding the columns in ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_folder = functools.cache(Folder)
        for batch in batches:
            for index, file in enumerate(
                batch.select(["folder", "filename"]).to_pylist()
            ):
                with get_folder(file["folder"]).open(file["filename"]) as stream:
                    for chunk in reader(stream):
                        values = [
                            pa.array([chunk[field.name]], field.type)
                            for field in arrow_schema
                        ]
                        yield pa.record_batch(
                            batch.slice(index, 1).columns + values,
                            batch.schema.names + schema.names,
                        )

    return (
        _repartition_files(files)
        .mapInArrow(read_partition, StructType([*files.schema, *schema]))
        .drop("folder")
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``filename`` in ``folder`` and return the number of files written."""
    location = qualify_path(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        for batch in batches:
            for file in batch.to_pylist():
                with root.create(file["filename"]) as stream:
                    stream.write(file["content"])
            yield batch.select(["filename"])

    return (
        files.select("filename", col("content").cast("binary"))
        .mapInArrow(write_partition, "filename string")
        .count()
    )


def estimate_io_cost() -> Column:
    """Estimate a file's I/O cost in bytes: ``size_bytes`` plus the open cost, capped because a file uses one task."""
    return least(zeroifnull("size_bytes") + FILE_OPEN_COST_BYTES, lit(TASK_BYTES))


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the task count from the files' I/O cost. Based on the listing's own size, Spark would use one task."""
    total_cost = files.agg(F.sum(estimate_io_cost())).first()[0] or 0
    return max(
        math.ceil(total_cost / TASK_BYTES),
        files.sparkSession.sparkContext.defaultParallelism,
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    return files.repartition(estimate_task_count(files), "filename")


def _digest_files(folders: pa.Array, names: pa.Array, algorithms: pa.Array) -> pa.Array:
    get_folder = functools.cache(Folder)
    files = zip(folders.to_pylist(), names.to_pylist(), algorithms.to_pylist())
    digests = [
        digest_chunks(get_folder(folder).chunks(name), algos)
        for folder, name, algos in files
    ]
    return pa.array(digests, ARROW_DIGESTS_TYPE)


def _build_listing_batch(subfolder: str, entries: list[fs.FileInfo]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "filename": pa.array(
                [posixpath.join(subfolder, entry.base_name) for entry in entries],
                pa.string(),
            ),
            "is_folder": pa.array([not entry.is_file for entry in entries], pa.bool_()),
            "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_at": pa.array(
                [entry.mtime for entry in entries], pa.timestamp("us")
            ),
        }
    )
