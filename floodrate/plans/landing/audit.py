"""Read-only verification of landed files against download plans.

``entries`` is the output of ``manifests.get_expected_checksums``. Each file is hashed once, by the task that reads it,
regardless of how many entries list it. Only names, sizes and digests are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_or,
    broadcast,
    col,
    explode,
    explode_outer,
    expr,
    getbit,
    isnull,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from floodrate.functions.digests import CHECKSUM_ALGORITHMS, is_available
from floodrate.operators.joins import lookup_join
from floodrate.sources.folders import with_digests, with_sizes
from floodrate.workspace import reliable_checkpoint

INVENTORY_ALGORITHMS = ("sha256", "md5", "sha3_256")

# Requested file names are hashed into at most this many buckets, keeping the lookup small enough to broadcast.
FILENAME_HASH_BUCKETS = 1 << 22

_CHECKSUM_KEY = ["filename", "algorithm", "expected"]


def hash_listed_files(
    entries: DataFrame, files: DataFrame, always: Sequence[str] = ()
) -> DataFrame:
    """Hash the listed files with their entries' algorithms, returning ``filename``, ``size_bytes`` and ``digests``.

    Bucket collisions may add extra files or algorithms. If ``always`` is non-empty, every file is returned and is
    also hashed with those algorithms.
    """
    algorithm_bit = expr(
        f"shiftleft(1, int(array_position(array{tuple(CHECKSUM_ALGORITHMS)}, algorithm)))"
    )
    bitmasks = entries.groupBy(_filename_bucket()).agg(
        bit_or(zeroifnull(algorithm_bit)).alias("bits")
    )
    candidates = files.select("*", _filename_bucket()).join(
        broadcast(bitmasks), "slot", "left" if always else "inner"
    )
    requested_algorithms = F.filter(
        lit(CHECKSUM_ALGORITHMS), lambda _, index: getbit("bits", index + 1) == 1
    )
    algorithms = array_union(
        requested_algorithms, lit(list(always)).cast("array<string>")
    )
    hashed_files = with_digests(
        with_sizes(candidates).withColumn("algorithms", algorithms)
    )
    return hashed_files.select("filename", "size_bytes", "digests")


def prefilter_files(files: DataFrame, requested_files: DataFrame) -> DataFrame:
    """Filter ``files`` to the requested names without shuffling them. Bucket collisions may cause false positives."""
    buckets = broadcast(requested_files.select(_filename_bucket()).distinct())
    return (
        files.select("*", _filename_bucket())
        .join(buckets, "slot", "left_semi")
        .drop("slot")
    )


def audit_entries(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Report each entry's file presence, digest and verification status, and whether it needs downloading."""
    is_present = col("digests").isNotNull()
    digest = col("digests")[col("algorithm")]
    verification = (
        when(~is_present, "missing")
        .when(isnull("expected"), "unchecked")
        .when(isnull("algorithm"), "unverifiable")
        .when(digest == col("expected"), "ok")
        .otherwise("mismatch")
    )
    return lookup_join(
        entries, hash_listed_files(entries, files), ["filename"], "left"
    ).select(
        "manifest_id",
        "entry_index",
        "filename",
        is_present.alias("present"),
        "expected",
        digest.alias("digest"),
        (~verification.isin("ok", "unchecked")).alias("needs_download"),
        verification.alias("verification"),
    )


def filter_verified_files(entries: DataFrame, hashed_files: DataFrame) -> DataFrame:
    """Return ``filename`` and ``size_bytes`` for the ``hash_listed_files`` rows that match any entry's checksum."""
    actual = hashed_files.select(
        "filename",
        "size_bytes",
        explode_outer("digests").alias("algorithm", "expected"),
    )
    expected = entries.select(*_CHECKSUM_KEY).distinct()
    return (
        reliable_checkpoint(actual)
        .join(expected, _CHECKSUM_KEY, "left_semi")
        .select("filename", "size_bytes")
        .distinct()
    )


def count_expected_checksums(entries: DataFrame) -> DataFrame:
    """Count entries by ``filename``, ``algorithm`` and ``expected`` digest."""
    return entries.groupBy(*_CHECKSUM_KEY).count()


def summarize_checksum_results(
    checksum_counts: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each file's entry count, checksum match and mismatch counts, and overall ``verdict``.

    Each file's few digests are joined to the pre-aggregated output of ``count_expected_checksums``, so frequently
    listed files do not skew the join.
    """
    entry_counts = checksum_counts.groupBy("filename").agg(
        F.sum("count").alias("entry_count"),
        F.sum(when(col("algorithm").isNotNull(), col("count"))).alias("checked_count"),
    )
    actual = hash_listed_files(checksum_counts, files).select(
        "filename", explode_outer("digests").alias("algorithm", "expected")
    )
    match_counts = (
        actual.join(checksum_counts, _CHECKSUM_KEY, "left")
        .groupBy("filename")
        .agg(F.sum("count").alias("ok_count"))
    )
    joined = (
        files.select("filename")
        .join(entry_counts, "filename", "left")
        .join(match_counts, "filename", "left")
        .fillna(0)
    )
    counts = joined.withColumn(
        "mismatch_count", col("checked_count") - col("ok_count")
    ).drop("checked_count")
    verdict = (
        when(col("entry_count") == 0, "unlisted")
        .when(col("ok_count") > 0, "ok")
        .when(col("mismatch_count") > 0, "mismatch")
        .otherwise("unchecked")
    )
    return counts.withColumn("verdict", verdict)


def build_inventory(
    files: DataFrame, algorithms: Sequence[str] = INVENTORY_ALGORITHMS
) -> DataFrame:
    """Return the size and digest per file and algorithm. The digest is null if ``hashlib`` lacks the algorithm."""
    supported_algorithms = sorted(
        filter(is_available, {name.lower() for name in algorithms})
    )
    hashed_files = with_digests(
        with_sizes(files).withColumn(
            "algorithms", lit(supported_algorithms).cast("array<string>")
        )
    )
    rows = hashed_files.withColumn("algorithm", explode(lit(list(algorithms))))
    return rows.select(
        "filename",
        "algorithm",
        "size_bytes",
        col("digests")[lower("algorithm")].alias("digest"),
    )


def find_unlisted_files(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return unlisted files, with ``copy_of`` naming the first listed file that has identical, non-empty content."""
    listed_names = entries.select("filename").distinct().withColumn("listed", lit(True))
    inventory = reliable_checkpoint(
        build_inventory(files, ["sha256"]).join(listed_names, "filename", "left")
    )
    originals = (
        inventory.filter("listed and size_bytes > 0")
        .groupBy("digest")
        .agg(F.min("filename").alias("copy_of"))
    )
    unlisted = inventory.filter("listed is null")
    return lookup_join(unlisted, originals, ["digest"], "left").select(
        "filename", "size_bytes", "copy_of"
    )


def _filename_bucket() -> Column:
    return pmod(xxhash64("filename"), lit(FILENAME_HASH_BUCKETS)).alias("slot")
