"""Landing queries over the ``manifests``, ``landed_files``, ``remote_files`` and ``policy_dictionary`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floodrate.functions.rates import RATES
from floodrate.plans.landing import audit, extracts, jobs, sync
from floodrate.plans.landing.manifests import (
    find_conflicts,
    get_expected_checksums,
    parse_manifests,
    explode_plan_entries,
)
from floodrate.sources.tables import read_table
from floodrate.workspace import new_scratch_path

# Policy columns used by the analyses, in the order they appear in extracts.
EXTRACT_COLUMNS = [
    "id",
    "policyEffectiveDate",
    "originalNBDate",
    "propertyState",
    "censusTract",
    "occupancyType",
    "rateMethod",
    "subsidizedRateType",
    "ratedFloodZone",
    *RATES,
    "policyCost",
]


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each download plan and quarantine the invalid ones."""
    plans = jobs.load_plans(
        read_table(spark, data_dir, "manifests"), new_scratch_path(spark, "manifests")
    )
    return plans.select("manifest_id", "status", "entry_count", "bad_entry_index")


def read_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all valid download plans with defaults applied. Invalid plans are quarantined."""
    return explode_plan_entries(
        jobs.load_plans(
            read_table(spark, data_dir, "manifests"),
            new_scratch_path(spark, "manifests"),
        )
    )


def manifest_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files with conflicting download plan entries, which would be overwritten on every run."""
    return find_conflicts(parse_manifests(read_table(spark, data_dir, "manifests")))


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and digests of every file in the landing folder."""
    return audit.build_inventory(read_table(spark, data_dir, "landed_files"))


def audit_landing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the landing folder against every plan and report which files are missing, stale or corrupt."""
    inputs = _read_tables(spark, data_dir, "manifests", "landed_files")
    return jobs.audit_files(*inputs, new_scratch_path(spark, "audit")).drop("expected")


def unlisted_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files not listed in any plan, identifying those that are duplicates of listed files."""
    manifests, files = _read_tables(spark, data_dir, "manifests", "landed_files")
    return audit.find_unlisted_files(
        get_expected_checksums(parse_manifests(manifests)), files
    )


def check_plans_against_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all broken URLs and outdated checksums in the plans. An actual sync stops at each plan's first error."""
    manifests, mirror = _read_tables(spark, data_dir, "manifests", "remote_files")
    return sync.check_mirror(get_expected_checksums(parse_manifests(manifests)), mirror)


def sync_landing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the download plans against the publisher's mirror and return the sync status of each entry."""
    inputs = _read_tables(spark, data_dir, "manifests", "landed_files", "remote_files")
    return jobs.sync_files(*inputs, new_scratch_path(spark, "sync")).select(
        *jobs.SYNC_COLUMNS
    )


def sync_and_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the downloads from the mirror, load the verified extracts and return a per-file report."""
    inputs = _read_tables(
        spark,
        data_dir,
        "manifests",
        "landed_files",
        "remote_files",
        "policy_dictionary",
    )
    return jobs.refresh_files(
        *inputs, new_scratch_path(spark, "landing"), new_scratch_path(spark, "refresh")
    )


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the landed policy extracts' headers and the data dictionary."""
    files, dictionary = _read_tables(
        spark, data_dir, "landed_files", "policy_dictionary"
    )
    return extracts.detect_schema_drift(
        extracts.filter_extracts(files), extracts.collect_dictionary_fields(dictionary)
    )


def validate_extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and invalid values per dictionary field in the landed extracts, and write out the invalid ones."""
    inputs = _read_tables(spark, data_dir, "landed_files", "policy_dictionary")
    return jobs.validate_values(*inputs, new_scratch_path(spark, "values"))


def ingest_verified_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the checksum-verified extracts into a typed table and return the accepted records."""
    inputs = _read_tables(
        spark, data_dir, "manifests", "landed_files", "policy_dictionary"
    )
    accepted = jobs.ingest_extracts(*inputs, new_scratch_path(spark, "ingest"))
    columns = extracts.policy_columns(accepted, EXTRACT_COLUMNS)
    return accepted.select("filename", col("line_number").cast("int"), *columns)


def tract_summary_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the downloads, load their policy records, then publish and return the tract rate summary."""
    inputs = _read_tables(
        spark, data_dir, "manifests", "landed_files", "policy_dictionary"
    )
    return jobs.summarize_extracts(*inputs, new_scratch_path(spark, "extract-summary"))


def conflicting_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with conflicting values in verified extracts. The summary silently uses the latest version."""
    inputs = _read_tables(
        spark, data_dir, "manifests", "landed_files", "policy_dictionary"
    )
    return extracts.find_conflicting_records(
        jobs.ingest_extracts(*inputs, new_scratch_path(spark, "ingest"))
    )
