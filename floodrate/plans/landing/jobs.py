"""Jobs that audit, sync and ingest the landing folder.

The ``_folder`` jobs take paths. The others take ``manifests`` (rows of ``manifest_id`` and ``body``) and ``files`` (a
file set), so they also support downloads stored in a table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from floodrate import schemas
from floodrate.functions.digests import is_available
from floodrate.functions.text import decode_utf8
from floodrate.plans.cohorts import RATING_COLUMNS, rating_cohort
from floodrate.plans.landing import audit, extracts, sync
from floodrate.plans.landing.manifests import (
    VALID,
    get_expected_checksums,
    filter_invalid_plans,
    parse_manifests,
)
from floodrate.plans.rates.summary import aggregate_rate_totals, summarize_totals
from floodrate.sources.folders import list_files, with_content
from floodrate.sources.paths import is_folder, join_path
from floodrate.sources.sinks import (
    write_parquet,
    write_partitioned_without_shuffle,
    write_tables,
)
from floodrate.sources.tables import read_validated_parquet
from floodrate.workspace import reliable_checkpoint

# Outcome codes for a download plan.
DONE, FAILED_ENTRY, INVALID_PLAN = 0, 1, 2

SYNC_COLUMNS = ["manifest_id", "entry_index", "filename", "status", "bytes_written"]
ACCOUNT_ALGORITHM = "sha3_512"


class ChecksumMismatch(ValueError):
    """Raised when a landed file's digest does not match the checksum in a download plan."""


def audit_folder(
    spark: SparkSession,
    plans_dir: str,
    landing_dir: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Report which files listed in the download plans are missing, stale or corrupt in a landing folder."""
    return audit_files(
        read_manifest_folder(spark, plans_dir),
        list_files(spark, landing_dir),
        output_dir,
        strict,
    )


def sync_folder(
    spark: SparkSession,
    plans_dir: str,
    landing_dir: str,
    mirror_path: str,
    output_dir: str,
) -> int:
    """Sync each download plan to its own folder and return the worst outcome code across all plans."""
    manifests = read_manifest_folder(spark, plans_dir)
    mirror = read_mirror(spark, mirror_path)
    sync_files(manifests, list_files(spark, landing_dir), mirror, output_dir)
    return _read_worst_outcome(spark, output_dir)


def refresh_folder(
    spark: SparkSession,
    plans_dir: str,
    landing_dir: str,
    mirror_path: str,
    dictionary_path: str,
    output_dir: str,
    algorithm: str = ACCOUNT_ALGORITHM,
) -> int:
    """Update the landing folder in place, load its extracts and return the worst outcome code across all plans."""
    manifests = read_manifest_folder(spark, plans_dir)
    mirror = read_mirror(spark, mirror_path)
    dictionary = read_validated_parquet(
        spark, dictionary_path, schemas.POLICY_DICTIONARY
    )
    refresh_files(
        manifests,
        list_files(spark, landing_dir),
        mirror,
        dictionary,
        landing_dir,
        output_dir,
        algorithm,
    )
    return _read_worst_outcome(spark, output_dir)


def summarize_folder(
    spark: SparkSession,
    plans_dir: str,
    landing_dir: str,
    dictionary_path: str,
    output_dir: str,
) -> DataFrame:
    """Verify the extracts in a landing folder, load their records and publish the tract rate summary."""
    dictionary = read_validated_parquet(
        spark, dictionary_path, schemas.POLICY_DICTIONARY
    )
    manifests = read_manifest_folder(spark, plans_dir)
    return summarize_extracts(
        manifests, list_files(spark, landing_dir), dictionary, output_dir
    )


def read_manifest_folder(spark: SparkSession, plans_dir: str) -> DataFrame:
    """Read a folder's .json files as manifests. ``manifest_id`` is a hash of the file name in ``manifest_file``."""
    manifest_files = list_files(spark, plans_dir).filter(
        col("filename").endswith(".json")
    )
    return with_content(manifest_files).select(
        shiftrightunsigned(xxhash64("filename"), 1).alias("manifest_id"),
        col("filename").alias("manifest_file"),
        decode_utf8(col("content")).alias("body"),
    )


def read_mirror(spark: SparkSession, mirror_path: str) -> DataFrame:
    """Read the mirror as a table if the path ends in .parquet, else as a folder storing each URL at ``HOST/PATH``."""
    is_table = mirror_path.rstrip("/").endswith(".parquet")
    return (
        read_validated_parquet(spark, mirror_path, schemas.REMOTE_FILES)
        if is_table
        else list_files(spark, mirror_path)
    )


def load_plans(manifests: DataFrame, output_dir: str) -> DataFrame:
    """Parse and validate the download plans, quarantining the invalid ones.

    Writes each invalid manifest in full to ``invalid_manifests``, with the reason. Returns all plans, checkpointed so
    they are parsed only once.
    """
    plans = reliable_checkpoint(parse_manifests(manifests))
    write_parquet(
        filter_invalid_plans(plans), join_path(output_dir, "invalid_manifests")
    )
    return plans


def audit_files(
    manifests: DataFrame, files: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Report which files listed in the download plans are missing, stale or corrupt.

    Writes and returns ``audit``; invalid plans go to ``invalid_manifests``. If ``strict``, a checksum mismatch raises
    ``ChecksumMismatch`` after the report is written.
    """
    plans = load_plans(manifests, output_dir)
    audit_results = _with_manifest_file(
        audit.audit_entries(get_expected_checksums(plans), files), plans
    )
    report = write_parquet(audit_results, join_path(output_dir, "audit"))
    if strict:
        mismatches = report.filter(col("verification") == "mismatch").orderBy(
            "manifest_id", "entry_index"
        )
        if mismatch := mismatches.first():
            raise ChecksumMismatch(
                f"{mismatch.filename}: expected digest {mismatch.expected}, found {mismatch.digest}"
            )
    return report


def sync_files(
    manifests: DataFrame, files: DataFrame, mirror: DataFrame, output_dir: str
) -> DataFrame:
    """Execute the download plans: keep valid files, and copy and verify the rest from the publisher's mirror.

    Files are copied to ``downloads/MANIFEST_ID``, and a rerun fetches only those still missing or invalid there. Writes
    and returns ``sync_entries``. ``sync_outcomes`` holds one code per plan: 0 done, 1 failed entry, 2 invalid plan.
    """
    spark = manifests.sparkSession
    downloads_dir = join_path(output_dir, "downloads")
    existing_downloads = (
        list_files(spark, downloads_dir) if is_folder(spark, downloads_dir) else None
    )
    plans = reliable_checkpoint(parse_manifests(manifests).drop("body"))
    entries = get_expected_checksums(plans).withColumn("target", sync.per_plan_path())
    planned_downloads = reliable_checkpoint(
        sync.plan_downloads(entries, files, mirror, downloads_dir, existing_downloads)
    )
    sync.copy_downloads(planned_downloads, mirror, downloads_dir)
    return _write_sync_report(plans, planned_downloads, downloads_dir, output_dir)


def refresh_files(
    manifests: DataFrame,
    files: DataFrame,
    mirror: DataFrame,
    dictionary: DataFrame,
    landing_dir: str,
    output_dir: str,
    algorithm: str = ACCOUNT_ALGORITHM,
) -> DataFrame:
    """Sync all download plans to one folder, load its verified extracts and report on every file.

    Downloads are written to ``landing_dir`` and replace landed ``files`` of the same name. If several share a name,
    the one with the highest ``manifest_id`` is used. Overwrites the ``sync_files`` reports, the ``records`` table of
    ``ingest_extracts`` and ``file_account``, so an interrupted run is safe to retry.

    Returns the file report: each file's ``origin``, size, ``algorithm`` digest and ``verified`` flag, plus the accepted
    and rejected line counts for verified extracts.
    """
    if not is_available(algorithm := algorithm.lower()):
        raise ValueError(f"There is no digest algorithm {algorithm}")
    plans = load_plans(manifests, output_dir)
    fields = extracts.collect_dictionary_fields(dictionary)
    entries = get_expected_checksums(plans).withColumn("target", col("filename"))
    planned_downloads = reliable_checkpoint(
        sync.reject_nested_targets(
            reliable_checkpoint(
                sync.plan_downloads(entries, files, mirror, landing_dir)
            )
        )
    )
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    written_files = sync.copy_downloads(
        planned_downloads, mirror, landing_dir
    ).withColumn("modified_at", now)
    _write_sync_report(plans, planned_downloads, landing_dir, output_dir)

    old_hashes, new_hashes = (
        audit.hash_listed_files(entries, file_set, always=[algorithm])
        for file_set in (files, written_files)
    )
    sources = [
        (
            files,
            reliable_checkpoint(
                old_hashes.join(written_files, "filename", "left_anti")
            ),
        ),
        (written_files, reliable_checkpoint(new_hashes)),
    ]
    digest_dfs, line_dfs = [], []
    for file_set, hashed_files in sources:
        verified_files = reliable_checkpoint(
            audit.filter_verified_files(entries, hashed_files)
        )
        digest_dfs.append(
            hashed_files.join(
                verified_files.select("filename", lit(True).alias("verified")),
                "filename",
                "left",
            )
        )
        line_dfs.append(
            extracts.read_extract_lines(
                extracts.filter_extracts(file_set), fields, only=verified_files
            )
        )
    records = _write_records(DataFrame.union(*line_dfs), fields, output_dir)
    file_report = _build_file_report(
        DataFrame.union(*digest_dfs), files, written_files, records, algorithm
    )
    return write_parquet(file_report, join_path(output_dir, "file_account"))


def ingest_extracts(
    manifests: DataFrame, files: DataFrame, dictionary: DataFrame, output_dir: str
) -> DataFrame:
    """Load the policy extracts that match a listed checksum, validating every line against the data dictionary.

    Overwrites ``records`` in a single pass: typed records go to the ``outcome=accepted`` partition, and invalid lines
    go to ``outcome=rejected`` with their file, line number and reason. Invalid plans go to ``invalid_manifests``.
    Returns the accepted records as stored.
    """
    entries = get_expected_checksums(load_plans(manifests, output_dir))
    candidates = extracts.filter_extracts(files)
    verified_files = reliable_checkpoint(
        audit.filter_verified_files(
            entries, audit.hash_listed_files(entries, candidates)
        )
    )
    fields = extracts.collect_dictionary_fields(dictionary)
    records = _write_records(
        extracts.read_extract_lines(candidates, fields, only=verified_files),
        fields,
        output_dir,
    )
    return records.filter(col("outcome") == "accepted").drop(
        "outcome", "reason", "line"
    )


def summarize_extracts(
    manifests: DataFrame, files: DataFrame, dictionary: DataFrame, output_dir: str
) -> DataFrame:
    """Verify and load the extracts, deduplicate their records and build the tract rate summary.

    Overwrites the outputs of ``ingest_extracts`` and ``tract_summary``, so an interrupted run is safe to retry.
    Returns the summary as stored.
    """
    accepted = ingest_extracts(manifests, files, dictionary, output_dir)
    rating_records = accepted.select(
        *extracts.DELIVERY_ORDER,
        *extracts.policy_columns(accepted, ["id", *RATING_COLUMNS]),
    )
    summary = summarize_totals(
        aggregate_rate_totals(
            rating_cohort(extracts.get_latest_records(rating_records))
        )
    )
    return write_parquet(summary, join_path(output_dir, "tract_summary"))


def validate_values(
    files: DataFrame, dictionary: DataFrame, output_dir: str
) -> DataFrame:
    """Validate every value in all policy extracts, verified or not, against its field's type.

    Writes ``invalid_values`` with each invalid value's file, line and field, and returns counts per dictionary field.
    """
    fields = extracts.collect_dictionary_fields(dictionary)
    results = reliable_checkpoint(
        extracts.validate_field_values(
            extracts.read_extract_lines(extracts.filter_extracts(files), fields), fields
        )
    )
    invalid_values = results.filter("value is not null").select(
        "filename", "line_number", "field_name", "value"
    )
    write_parquet(invalid_values, join_path(output_dir, "invalid_values"))
    counts = results.groupBy("field_name").agg(
        F.sum("value_count").alias("value_count"),
        F.sum("empty_count").alias("empty_count"),
        count("value").alias("invalid_count"),
        count_distinct("filename").alias("invalid_files"),
    )
    return (
        dictionary.select("field_name", "field_type")
        .join(counts, "field_name", "left")
        .fillna(0)
    )


def _write_records(
    lines: DataFrame, fields: extracts.Fields, output_dir: str
) -> DataFrame:
    outcome = when(isnull("reason"), "accepted").otherwise("rejected")
    records = extracts.parse_records(lines, fields).withColumn("outcome", outcome)
    return write_partitioned_without_shuffle(
        records, join_path(output_dir, "records"), "outcome"
    )


def _build_file_report(
    hashed_files: DataFrame,
    existing_files: DataFrame,
    written_files: DataFrame,
    records: DataFrame,
    algorithm: str,
) -> DataFrame:
    outcomes = ("accepted", "rejected")
    is_verified = col("verified").isNotNull()
    counts = records.groupBy("filename").agg(
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes)
    )
    for metadata in (
        existing_files.selectExpr("filename", "true AS existed"),
        written_files.select("filename", "manifest_id"),
        counts,
    ):
        hashed_files = hashed_files.join(metadata, "filename", "left")
    is_loaded = is_verified & col("filename").endswith(extracts.EXTRACT_SUFFIX)
    return hashed_files.select(
        "filename",
        when(isnull("manifest_id"), "kept")
        .when(col("existed"), "replaced")
        .otherwise("added")
        .alias("origin"),
        "manifest_id",
        "size_bytes",
        col("digests")[algorithm].alias("digest"),
        is_verified.alias("verified"),
        *(
            when(is_loaded, zeroifnull(outcome)).alias(f"{outcome}_lines")
            for outcome in outcomes
        ),
    )


def _write_sync_report(
    plans: DataFrame, planned_downloads: DataFrame, target_dir: str, output_dir: str
) -> DataFrame:
    """Write the sync reports. ``path`` is each entry's download location, whether or not it had to be fetched."""
    path = concat(lit(join_path(target_dir, "")), "target").alias("path")
    entries = planned_downloads.select(*SYNC_COLUMNS, "problem", "name", path)
    errors = planned_downloads.filter("problem is not null").select(
        "manifest_id", "problem"
    )
    is_invalid = col("status") != VALID
    outcomes = plans.join(errors, "manifest_id", "left").select(
        "manifest_id",
        when(is_invalid, INVALID_PLAN)
        .when(isnull("problem"), DONE)
        .otherwise(FAILED_ENTRY)
        .alias("outcome"),
        when(is_invalid, col("status")).otherwise(col("problem")).alias("problem"),
    )
    reports = {
        "sync_entries": _with_manifest_file(entries, plans),
        "sync_outcomes": _with_manifest_file(outcomes, plans),
    }
    return write_tables(output_dir, **reports)["sync_entries"]


def _with_manifest_file(report: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``manifest_file`` to the report if the plans were read from a folder."""
    if "manifest_file" not in plans.columns:
        return report
    return report.join(plans.select("manifest_id", "manifest_file"), "manifest_id")


def _read_worst_outcome(spark: SparkSession, output_dir: str) -> int:
    return (
        spark.read.parquet(join_path(output_dir, "sync_outcomes"))
        .agg(F.max("outcome"))
        .first()[0]
        or DONE
    )
