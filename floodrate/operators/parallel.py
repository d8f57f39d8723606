"""Helpers for increasing parallelism where Spark would otherwise leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that must not be coalesced because its few rows are compute-heavy."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *unique_key)
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that one action's straggler tasks overlap with the others.

    Actions inherit the caller's job group. Waits for all, then returns results in order or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
