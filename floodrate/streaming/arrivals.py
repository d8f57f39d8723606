"""Streaming file source with ``foreachBatch`` micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from floodrate.schemas import Schema, to_struct_type
from floodrate.sources.paths import join_path, get_folder_size
from floodrate.sources.sinks import write_partitioned_without_shuffle


@dataclass(frozen=True)
class FileStreamSource:
    """A landing folder for fully written Parquet files, with its rate limit and trigger settings.

    Each micro-batch reads up to ``batch_bytes`` of files. With an ``interval`` such as "10 minutes", the query runs
    indefinitely. Without one, it processes the available files and stops, which suits scheduled runs.
    """

    folder: str
    batch_bytes: int = 64 << 30
    interval: str | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the folder recursively as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(to_struct_type(schema))
        return reader.options(
            maxBytesPerTrigger=self.batch_bytes, recursiveFileLookup=True
        ).parquet(str(self.folder))

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_dir: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``process_batch``, checkpointing in ``output_dir``.

        After a restart, the last batch may be replayed with the same ID, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", join_path(output_dir, "progress")
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def replay(table: DataFrame, folder: str, num_batches: int = 3) -> FileStreamSource:
    """Write a Parquet-backed table to ``folder`` and return a source that reads it in at least ``num_batches`` batches.

    Use this to backfill a streaming job from historical data. Rows are unchanged but hash-partitioned by source file
    and row index, which spreads related rows and duplicates across batches.
    """
    partition_id = pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_batches)
    )
    write_partitioned_without_shuffle(
        table.withColumn("delivery", partition_id), folder, "delivery"
    )
    # Allow half a batch of headroom so that uneven file sizes do not cause an extra batch.
    return FileStreamSource(
        folder,
        batch_bytes=1
        + int(get_folder_size(table.sparkSession, folder) / (num_batches - 0.5)),
    )
