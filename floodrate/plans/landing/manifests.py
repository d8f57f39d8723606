"""Parse and validate download plans: JSON arrays of files to fetch, each with a name, URL and optional checksum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    from_json,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    transform,
    when,
    zip_with,
)

from floodrate.functions.digests import normalize_algorithm
from floodrate.operators.columns import with_columns_evaluated_once

VALID = "valid"
DEFAULT_ALGORITHM = "sha256"

_ENTRY_SCHEMA = "name string, url string, filename string, checksum string, checksum_algorithm string"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNSAFE_PATH_PATTERN = r"\A/|(?:\A|/)\.\.(?:/|\z)"


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse manifests into the *plans* that the other functions take, adding ``entries`` and validation results.

    The validation columns are ``status``, ``entry_count`` and ``bad_entry_index`` (the first invalid entry).
    """
    body = col("body")
    format_error = when(~_is_json(body), "not_json").when(
        ~body.rlike(r"\A\s*\["), "not_array"
    )
    array_json = when(isnull("_shape"), body)
    # Elements are parsed as strings, so a quoted object looks like a real one. Blank all strings to distinguish them.
    outlines = _parse_json_array(regexp_replace(array_json, _JSON_STRING_PATTERN, '""'))
    entries = transform(
        transform(
            _parse_json_array(array_json), lambda text: from_json(text, _ENTRY_SCHEMA)
        ),
        _with_defaults,
    )
    parsed = manifests.withColumn("_shape", format_error).withColumn("entries", entries)

    first_error = get(array_compact("_faults"), 0)
    return with_columns_evaluated_once(
        parsed.withColumn("_faults", zip_with(outlines, "entries", _entry_error)),
        status=coalesce("_shape", first_error, lit(VALID)),
        entry_count=array_size("entries"),
        bad_entry_index=(array_position("_faults", first_error) - 1).cast("int"),
    ).drop("_shape", "_faults")


def filter_invalid_plans(plans: DataFrame) -> DataFrame:
    """Return the invalid manifests in full, with the reason in ``status``."""
    return plans.filter(col("status") != VALID).drop("entries")


def explode_plan_entries(plans: DataFrame) -> DataFrame:
    """Explode valid plans into one row per entry, with its ``entry_index`` and defaults applied."""
    valid_entries = when(col("status") == VALID, col("entries"))
    exploded = plans.select(
        "manifest_id", posexplode(valid_entries).alias("entry_index", "entry")
    )
    return exploded.select("manifest_id", "entry_index", "entry.*")


def get_expected_checksums(plans: DataFrame) -> DataFrame:
    """Return the entries with their lowercase ``expected`` digest and, if it can be verified, its ``algorithm``."""
    expected = lower("checksum")
    algorithm = when(
        expected.isNotNull(), normalize_algorithm(col("checksum_algorithm"))
    )
    entries = explode_plan_entries(plans).withColumns(
        {"expected": expected, "algorithm": algorithm}
    )
    return entries.drop("checksum", "checksum_algorithm")


def find_conflicts(plans: DataFrame) -> DataFrame:
    """Return the files listed with multiple URLs, or with different checksums for the same algorithm."""
    has_checksum = col("checksum").isNotNull()
    algorithm = when(has_checksum, lower("checksum_algorithm"))
    checksum = lower("checksum")
    file_stats = (
        explode_plan_entries(plans)
        .groupBy("filename")
        .agg(
            count("*").alias("entry_count"),
            count_distinct("manifest_id").alias("manifest_count"),
            count_distinct("url").alias("url_count"),
            (count_distinct(algorithm, checksum) > count_distinct(algorithm)).alias(
                "checksum_conflict"
            ),
        )
    )
    return file_stats.filter("checksum_conflict or url_count > 1")


def _parse_json_array(array_json: Column) -> Column:
    return from_json(array_json, "array<string>", _STRICT_JSON)


def _is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark ignores trailing content after the first value, so the text is wrapped in an array and followed by a sentinel
    that it cannot contain. The text is valid only if the sentinel is parsed as the second element.
    """
    sentinel = sha2(text, 256)
    elements = _parse_json_array(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return get(elements, 1).eqNullSafe(sentinel)


def _with_defaults(entry: Column) -> Column:
    return struct(
        entry["name"].alias("name"),
        entry["url"].alias("url"),
        coalesce(entry["filename"], entry["name"]).alias("filename"),
        when(entry["checksum"] != "", entry["checksum"]).alias("checksum"),
        coalesce(entry["checksum_algorithm"], lit(DEFAULT_ALGORITHM)).alias(
            "checksum_algorithm"
        ),
    )


def _entry_error(outline: Column, entry: Column) -> Column:
    return (
        when(outline.isNull() | ~outline.startswith("{"), "not_object")
        .when(entry["name"].isNull(), "missing_name")
        .when(entry["url"].isNull(), "missing_url")
        .when(entry["filename"].rlike(_UNSAFE_PATH_PATTERN), "unsafe_path")
    )
