"""Parquet tables written in numbered batches, so that an interrupted run can be retried safely.

A batch is an ordinary Parquet directory. It is committed once Spark writes its ``_SUCCESS`` marker, and is not
rewritten after that. Readers therefore see only complete batches, and replaying a batch is a no-op. Each table
assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from floodrate.operators.latest import latest_per_key
from floodrate.operators.parallel import get_shuffle_partition_count
from floodrate.sources.paths import join_path, make_folder, glob_paths, qualify_path

BATCH_COLUMN = "batch"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class AppendTable:
    """A table that is the union of its batches. Reads include the batch number in the ``batch`` column.

    If ``schema`` is provided, the table reads as empty until the first batch is committed. ``folders`` optionally
    lists the columns to partition each batch by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        folders: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self._folders = list(folders)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = glob_paths(self.spark, join_path(self._folder("*"), "_SUCCESS"))
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def append(self, df: DataFrame, batch: int, replace: bool = False) -> None:
        """Write ``df`` as the given batch. An already committed batch is overwritten only if ``replace`` is set."""
        self._schema = df.schema
        if replace or not glob_paths(
            self.spark, join_path(self._folder(batch), "_SUCCESS")
        ):
            self._write(df, self._folder(batch))

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given ``batches`` (default: all committed batches)."""
        batches = self.batches() if batches is None else batches
        reader = (
            self.spark.read.option("basePath", self.path)
            if batches
            else self.spark.read
        )
        if self._schema is not None:
            reader = reader.schema(
                StructType([*self._schema, StructField(BATCH_COLUMN, LongType())])
            )
        elif not batches:
            raise FileNotFoundError(f"No complete batch in {self.path}")
        return reader.parquet(*map(self._folder, batches))

    def _write(self, df: DataFrame, batch_dir: str) -> None:
        df = df.hint("rebalance", *self._folders) if self._folders else df
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            batch_dir, mode="overwrite", partitionBy=self._folders or None
        )

    def _folder(self, batch: int | str) -> str:
        return join_path(self.path, f"{BATCH_COLUMN}={batch}")


class BucketedTable(AppendTable):
    """A table whose batches are bucketed by ``keys``, so a single batch can be joined on them without a shuffle.

    Spark keeps bucketing metadata only in its catalog, so a batch is registered there just while it is written or
    opened. The bucket count is fixed at the shuffle partition count when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given ``batches`` (default: all committed batches)."""
        if not batches or len(batches) > 1:
            return super().read(batches)
        schema_ddl = super().read(batches).drop(BATCH_COLUMN).schema.toDDL()
        bucket_spec = (
            f"CLUSTERED BY ({', '.join(self._keys)}) INTO {self._buckets()} BUCKETS"
        )
        location = (
            qualify_path(self.spark, self._folder(batches[0]))
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._catalog_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(name).withColumn(
                BATCH_COLUMN, lit(batches[0]).cast("long")
            )

    def _write(self, df: DataFrame, batch_dir: str) -> None:
        num_buckets = self._buckets()
        writer = (
            df.repartition(num_buckets, *self._keys)
            .write.bucketBy(num_buckets, *self._keys)
            .options(**_SUCCESS_MARKER_OPTIONS)
        )
        with self._catalog_name() as name:
            writer.saveAsTable(
                name,
                "parquet",
                mode="overwrite",
                path=qualify_path(self.spark, batch_dir),
            )

    def _buckets(self) -> int:
        marker_prefix = join_path(self.path, "_buckets-")
        if not glob_paths(self.spark, f"{marker_prefix}*"):
            make_folder(
                self.spark, f"{marker_prefix}{get_shuffle_partition_count(self.spark)}"
            )
        return int(glob_paths(self.spark, f"{marker_prefix}*")[0].rpartition("-")[2])

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
        name = f"floodrate_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


class UpsertTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent change batches.

    An upsert writes only the changed rows, regardless of table size. Reads return the row with the highest
    ``precedence`` values for each key, by default the one from the latest batch. After ``compact_after`` change
    batches the table is compacted into a new snapshot; batches older than the latest snapshot are no longer read.

    Set ``bucketed`` for large tables. The snapshot is then shuffled once on write and never on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (BATCH_COLUMN,),
        schema: StructType | str | None = None,
        compact_after: int = 32,
        bucketed: bool = False,
    ):
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.compact_after = compact_after
        snapshot_dir = join_path(path, "snapshots")
        self.snapshots = (
            BucketedTable(spark, snapshot_dir, keys, schema)
            if bucketed
            else AppendTable(spark, snapshot_dir, schema)
        )
        self.changes = AppendTable(spark, join_path(path, "changes"), schema)

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 if the table has never been written."""
        return max(self.snapshots.batches() + self.changes.batches(), default=-1) + 1

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df`` as ``batch`` (default: the next). Keys must be unique and non-null. A replay is a no-op."""
        snapshot_batch, change_batches = self._current_batches()
        if snapshot_batch is None:
            self.snapshots.append(df, batch or 0)
            return
        last_batch = max([snapshot_batch, *change_batches])
        batch = last_batch + 1 if batch is None else batch
        if batch > last_batch:
            self.changes.append(df, batch)
            if len(change_batches) + 1 >= self.compact_after:
                self.snapshots.append(self.read(), batch)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys in ``only``."""
        snapshot_batch, change_batches = self._current_batches()

        def filter_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else df.join(only.select(*self.keys), self.keys, "left_semi")
            )

        snapshot = self.snapshots.read(
            [] if snapshot_batch is None else [snapshot_batch]
        )
        if not change_batches:
            return filter_keys(snapshot).drop(BATCH_COLUMN)
        changes = self.changes.read(change_batches)
        if only is None:
            return self._overlay(snapshot, changes).drop(BATCH_COLUMN)
        return latest_per_key(
            filter_keys(snapshot.unionByName(changes)), self.keys, self.precedence
        ).drop(BATCH_COLUMN)

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge changes, ranking only changed keys. Snapshot rows with null precedence always lose, so skip ranking them."""
        changed_keys = changes.select(*self.keys)
        has_precedence = " and ".join(f"{name} is not null" for name in self.precedence)
        candidates = snapshot.filter(has_precedence).join(
            changed_keys, self.keys, "left_semi"
        )
        latest = latest_per_key(
            candidates.unionByName(changes), self.keys, self.precedence
        )
        return snapshot.join(changed_keys, self.keys, "left_anti").unionByName(latest)

    def _current_batches(self) -> tuple[int | None, list[int]]:
        snapshot_batch = max(self.snapshots.batches(), default=None)
        return snapshot_batch, (
            []
            if snapshot_batch is None
            else [batch for batch in self.changes.batches() if batch > snapshot_batch]
        )
