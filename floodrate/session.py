"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Jobs truncate lineage with reliable checkpoints, which Spark should clean up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults, applied unless the cluster or the caller has set a value.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Splitting a skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when partitions are this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The JVM does not JIT-compile methods larger than this, so Spark should avoid such generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state never expires because late rows are never dropped, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "floodrate", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; master and resources are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    configured_keys = {*dict(spark.sparkContext.getConf().getAll()), *(settings or ())}
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in configured_keys:
            spark.conf.set(key, value)
    return spark
