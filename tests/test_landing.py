"""Test download validation against a pure Python reference. All manifests, URLs and corrupt files are synthetic."""

import collections
import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, lit

from floodrate.functions.fields import split_fields
from floodrate.plans.landing import audit, extracts, jobs, queries
from floodrate.plans.landing.manifests import get_expected_checksums, parse_manifests
from floodrate.plans.rates.sql import build_tract_summary_sql
from floodrate.plans.steps import queries as steps
from floodrate.sources.folders import CHUNK_BYTES, list_files
from floodrate.sources.tables import read_table
from tests import awkward
from tests import plain_landing as plain
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    max_partition_fraction,
    find_plan_nodes,
    find_shuffles,
)
from tests.tables import read_files, read_rows, to_decimals, write_files, write_tables


def read_input_tables(spark, data_dir, *names):
    return [read_table(spark, data_dir, name) for name in names]


def parse_extract_lines(files, **size_options):
    return extracts.read_extract_lines(
        extracts.filter_extracts(files), awkward.DICTIONARY, **size_options
    )


@pytest.fixture(scope="module")
def real_folder(spark, awkward_dir, tmp_path_factory):
    """Write the edge-case landed files to a directory and return its file listing."""
    return list_files(
        spark,
        write_files(
            tmp_path_factory.mktemp("landed"), plain.read_landed_files(awkward_dir)
        ),
    )


def test_malformed_json_validation_matches_stdlib_parser(spark):
    rng = random.Random(1)
    valid_json = '[{"name": "a\\"b", "url": 12, "x": [1.5, {"y": null}]}, {"name": "c", "url": "d"}]'
    bodies = [
        *awkward.MALFORMED_MANIFESTS,
        '[{"name": "../a", "name": "b", "url": "u"}]',
        "[NaN]",
        "[1,]",
        "\n[ ]\t",
    ]
    for _ in range(1500):
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(['"', *"[]{},:\\/ 0.-en\n", "", ""])
        bodies.append(
            valid_json[:offset] + inserted + valid_json[offset + rng.randrange(3) :]
        )
    parsed_df = parse_manifests(
        spark.createDataFrame(
            list(enumerate(bodies)), "manifest_id bigint, body string"
        )
    )
    expected = [
        (index, body, *plain.validate_manifest(body))
        for index, body in enumerate(bodies)
    ]
    assert_rows(parsed_df.drop("entries"), expected)


def test_audit_matches_reference(spark, any_dir):
    assert_rows(queries.audit_landing_area(spark, any_dir), plain.audit(any_dir))


def test_audit_steps_match_reference(spark, awkward_dir):
    expected = list(plain.audit(awkward_dir))
    assert_rows(
        steps.detect_stale_files(spark, awkward_dir),
        [(*row[:4], row[5]) for row in expected],
    )
    verified = steps.verify_checksums(spark, awkward_dir).drop("expected")
    assert_rows(verified, [(*row[:3], row[4], row[6]) for row in expected])


def test_directory_audit_includes_empty_and_hidden_files(spark, awkward_dir, tmp_path):
    landed_files = plain.read_landed_files(awkward_dir)
    files = list_files(spark, write_files(tmp_path / "landed", landed_files))
    report = jobs.audit_files(
        read_table(spark, awkward_dir, "manifests"), files, str(tmp_path / "out")
    )
    assert_rows(report.drop("expected"), plain.audit(awkward_dir))
    assert read_files(tmp_path / "landed") == landed_files
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/invalid_manifests").select("body"),
        zip(awkward.MALFORMED_MANIFESTS),
    )


def test_strict_audit_reports_expected_and_actual_digests(spark, tmp_path):
    files = list_files(spark, write_files(tmp_path / "landed", {"a": b"x"}))

    def run_audit(checksum):
        body = json.dumps(
            [
                {
                    "name": "a",
                    "url": "u",
                    "checksum": checksum,
                    "checksum_algorithm": "md5",
                }
            ]
        ).encode()
        manifests = jobs.read_manifest_folder(
            spark, write_files(tmp_path / "plans", {"plan.json": body})
        )
        return jobs.audit_files(manifests, files, str(tmp_path / "out"), strict=True)

    digest = hashlib.md5(b"x").hexdigest()
    assert run_audit(digest).first().verification == "ok"
    with pytest.raises(
        jobs.ChecksumMismatch, match=f"a: expected digest abc, found {digest}"
    ):
        run_audit("ABC")


def test_file_checksums_match_hashlib(spark, any_dir):
    expected = [
        (name, algorithm, len(content), hashlib.new(algorithm, content).hexdigest())
        for name, content in plain.read_landed_files(any_dir).items()
        for algorithm in ("sha256", "md5", "sha3_256")
    ]
    assert_rows(queries.file_checksums(spark, any_dir), expected)


def test_all_checksum_algorithms_on_table_and_directory_sources(spark, tmp_path):
    contents = {
        "deep/er/large.gz": random.Random(1).randbytes(2 * CHUNK_BYTES + 1),
        "_empty": b"",
    }
    algorithms = [*plain.ALGORITHMS, "MD5", "sha3_512", "blake2s", "crc32"]
    expected = [
        (
            name,
            algorithm,
            len(content),
            (
                None
                if algorithm == "crc32"
                else hashlib.new(algorithm, content).hexdigest()
            ),
        )
        for name, content in contents.items()
        for algorithm in algorithms
    ]
    files_table = spark.createDataFrame(
        list(contents.items()), "filename string, content binary"
    )
    assert_rows(audit.build_inventory(files_table, algorithms), expected)
    assert_rows(
        audit.build_inventory(
            list_files(spark, write_files(tmp_path, contents)), algorithms
        ),
        expected,
    )


def test_sync_matches_reference(spark, any_dir):
    assert_rows(queries.sync_landing_area(spark, any_dir), plain.sync(any_dir, {}))


def test_sync_handles_repeated_overwrites_of_same_file(spark, tmp_path, configured):
    rng = random.Random(1)
    versions = {"old": b"1", "new": b"2"}

    def make_entry(url, algorithm):
        checksum = rng.choice([None, hashlib.new(algorithm, versions[url]).hexdigest()])
        return {
            "name": "a",
            "url": url,
            "checksum": checksum,
            "checksum_algorithm": rng.choice([algorithm] * 9 + [""]),
        }

    manifest = [
        make_entry(rng.choice(list(versions)), rng.choice(plain.ALGORITHMS))
        for _ in range(20_000)
    ]
    data_dir = write_tables(
        tmp_path,
        manifests=[{"manifest_id": 1, "body": json.dumps(manifest)}],
        remote_files=[
            {"url": url, "http_status": 200, "content": content}
            for url, content in versions.items()
        ],
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        assert_rows(
            queries.sync_landing_area(spark, data_dir), plain.sync(data_dir, {})
        )


def test_mirror_check_matches_equivalent_landing_audit(spark, any_dir, tmp_path):
    ok_responses = [
        row for row in read_rows(any_dir, "remote_files") if row["http_status"] == 200
    ]
    manifests = {
        manifest_id: [entry | {"filename": entry["url"]} for entry in entries]
        for manifest_id, entries in plain.read_manifest_entries(any_dir).items()
    }
    reference_dir = write_tables(
        tmp_path,
        manifests=[
            {"manifest_id": manifest_id, "body": json.dumps(entries)}
            for manifest_id, entries in manifests.items()
        ],
        landed_files=[
            row | {"filename": row["url"]}
            for row in ok_responses
            if row["content"] is not None
        ],
    )
    expected = [
        (*entry, digest, verification)
        for *entry, _, digest, _, verification in plain.audit(reference_dir)
    ]
    assert_rows(
        queries.check_plans_against_mirror(spark, any_dir).drop("expected"), expected
    )


def test_sync_writes_files_and_resumes_after_interruption(spark, awkward_dir, tmp_path):
    tables = read_input_tables(
        spark, awkward_dir, "manifests", "landed_files", "remote_files"
    )
    downloads = {}
    entries = jobs.sync_files(*tables, str(tmp_path)).collect()
    failed_ids = {
        row[0]
        for row in plain.sync(awkward_dir, downloads)
        if row[3] in ("fetch_failed", "mismatch")
    }
    assert read_files(tmp_path / "downloads") == downloads
    assert all(
        "expected digest" in row.problem for row in entries if row.status == "mismatch"
    )
    valid_manifests = plain.read_manifest_entries(awkward_dir)
    all_ids = [row["manifest_id"] for row in read_rows(awkward_dir, "manifests")]
    outcomes = [
        (
            manifest_id,
            int(manifest_id in failed_ids) if manifest_id in valid_manifests else 2,
        )
        for manifest_id in all_ids
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/sync_outcomes").drop("problem"), outcomes
    )

    existing_files = {
        path: content if index % 4 else b"damaged"
        for index, (path, content) in enumerate(downloads.items())
        if index % 3
    }
    write_files(tmp_path / "stopped" / "downloads", existing_files)
    resumed = jobs.sync_files(*tables, str(tmp_path / "stopped")).drop(
        "problem", "name", "path"
    )
    assert_rows(resumed, plain.sync(awkward_dir, existing_files))
    assert read_files(tmp_path / "stopped" / "downloads") == existing_files


def test_invalid_filename_fails_only_its_manifest(spark, tmp_path):
    names = ["fine", "", "folder/", ".", "x" * 300, "nul\0"]
    bodies = [json.dumps([{"name": name, "url": "u"}]) for name in names]
    data_dir = write_tables(
        tmp_path,
        manifests=[
            {"manifest_id": manifest_id, "body": body}
            for manifest_id, body in enumerate(bodies)
        ],
        remote_files=[{"url": "u", "http_status": 200, "content": b"x"}],
    )
    jobs.sync_files(
        *read_input_tables(
            spark, data_dir, "manifests", "landed_files", "remote_files"
        ),
        f"{tmp_path}/out",
    )
    assert read_files(tmp_path / "out" / "downloads") == {"0/fine": b"x"}
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/sync_outcomes").drop("problem"),
        enumerate([0, 1, 1, 1, 1, 1]),
    )


def test_write_failure_leaves_no_file_and_skips_remaining_entries(spark, tmp_path):
    names_per_manifest = [
        ["a", "x" * 300, "z"],
        ["a", "a/b", "z"],
        ["a/b", "a", "z"],
        ["a", "taken", "z"],
    ]
    bodies = [
        json.dumps([{"name": name, "url": "u"} for name in names])
        for names in names_per_manifest
    ]
    data_dir = write_tables(
        tmp_path,
        manifests=[
            {"manifest_id": manifest_id, "body": body}
            for manifest_id, body in enumerate(bodies)
        ],
        remote_files=[{"url": "u", "http_status": 200, "content": b"abc"}],
    )
    (tmp_path / "out/downloads/3/taken").mkdir(parents=True)
    report = jobs.sync_files(
        *read_input_tables(
            spark, data_dir, "manifests", "landed_files", "remote_files"
        ),
        f"{tmp_path}/out",
    )
    outcomes = [(0, "downloaded", 3), (1, "fetch_failed", 0), (2, "skipped", 0)]
    assert_rows(
        report.select("entry_index", "status", "bytes_written"),
        outcomes * len(names_per_manifest),
    )
    assert read_files(tmp_path / "out/downloads") == dict.fromkeys(
        ["0/a", "1/a", "2/a/b", "3/a"], b"abc"
    )


def test_sync_and_ingest_matches_reference(spark, any_dir):
    assert_rows(
        queries.sync_and_ingest_extracts(spark, any_dir), plain.refresh(any_dir)
    )


def test_refresh_downloads_and_ingests_missing_files_from_mirror_directory(
    spark, awkward_dir, tmp_path
):
    extract = b"id,policyCost\n1,100\nx,5\n"
    large_content = random.Random(1).randbytes(2 * CHUNK_BYTES + 1)
    extract_entry = {
        "name": "Extract",
        "url": "https://host.example/a",
        "filename": "new/a.csv",
    }
    manifests = {
        "first.json": [
            extract_entry | {"checksum": hashlib.sha256(extract).hexdigest()}
        ],
        "second.json": [{"name": "large.bin", "url": "https://host.example/large"}],
        "third.json": [extract_entry | {"filename": "large.bin/below"}],
    }
    paths = [
        write_files(
            tmp_path / "plans",
            {
                name: json.dumps(manifest).encode()
                for name, manifest in manifests.items()
            },
        ),
        write_files(
            tmp_path / "landed",
            {"old.txt": b"", f".{'0' * 32}.partial": b"left by a lost task"},
        ),
        write_files(
            tmp_path / "mirror",
            {"host.example/a": extract, "host.example/large": large_content},
        ),
        f"{awkward_dir}/policy_dictionary.parquet",
        f"{tmp_path}/out",
    ]
    for origin, status in (("added", "downloaded"), ("kept", "cached")):
        assert (
            jobs.refresh_folder(spark, *paths, algorithm="blake2s") == jobs.FAILED_ENTRY
        )
        file_report, entries, records = (
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name in ("file_account", "sync_entries", "records")
        )
        assert_rows(
            file_report.select(
                "filename", "origin", "digest", "accepted_lines", "rejected_lines"
            ),
            [
                ("new/a.csv", origin, hashlib.blake2s(extract).hexdigest(), 1, 1),
                (
                    "large.bin",
                    origin,
                    hashlib.blake2s(large_content).hexdigest(),
                    None,
                    None,
                ),
                ("old.txt", "kept", hashlib.blake2s().hexdigest(), None, None),
            ],
        )
        assert_rows(
            entries.select("manifest_file", "status"),
            zip(manifests, [status, status, "fetch_failed"]),
        )
        assert (
            entries.filter("manifest_file = 'first.json'").first().path
            == f"{tmp_path}/landed/new/a.csv"
        )
        assert_rows(
            records.select("id", "policyCost", "outcome"),
            [(1, 100, "accepted"), (None, 5, "rejected")],
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.audit_landing_area,
        queries.check_plans_against_mirror,
        queries.ingest_verified_extracts,
    ],
)
def test_file_content_is_not_shuffled(spark, awkward_dir, plans_run, query):
    query(spark, awkward_dir).collect()
    assert find_shuffles(plans_run, "filename") and not find_shuffles(
        plans_run, "content", "lines"
    )


def test_ingestion_shuffles_content_once_when_verified_filenames_are_not_broadcast(
    spark, awkward_dir, plans_run, monkeypatch
):
    monkeypatch.setattr(extracts, "hint_if_small", lambda df: df)
    queries.ingest_verified_extracts(spark, awkward_dir)
    assert len(find_shuffles(plans_run, "content", "lines")) == 1


def test_fully_cached_sync_does_not_shuffle_mirror_content(spark, tmp_path, plans_run):
    data_dir = write_tables(
        tmp_path,
        manifests=[{"manifest_id": 1, "body": '[{"name": "a", "url": "u"}]'}],
        landed_files=[{"filename": "a", "content": b"x"}],
        remote_files=[
            {"url": url, "http_status": 200, "content": b"x"} for url in "uvw"
        ],
    )
    assert queries.sync_landing_area(spark, data_dir).first().status == "cached"
    assert not find_shuffles(plans_run, "content")


def test_mirror_is_filtered_by_semi_join_before_shuffle(spark, awkward_dir, plans_run):
    queries.sync_landing_area(spark, awkward_dir)
    (shuffle,) = find_shuffles(plans_run, "content")
    assert any(
        join.joinType().toString() == "LeftSemi"
        for join in find_plan_nodes([shuffle], "BroadcastHashJoin")
    )


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('"",,a \\$', k=rng.randrange(1, 9))) for _ in range(3000)
    }
    split_df = spark.createDataFrame(list(zip(lines)), "line string").withColumn(
        "fields", split_fields(col("line"))
    )
    assert_rows(split_df, [(line, plain.parse_csv_line(line)) for line in lines])


def test_schema_drift_matches_reference(spark, any_dir):
    files_by_header = collections.defaultdict(list)
    defined = set(plain.read_field_types(any_dir))
    for name, content in plain.read_landed_files(any_dir).items():
        if name.endswith(".csv"):
            files_by_header[
                next((line for _, line in plain.get_non_empty_lines(content)), "")
            ].append(name)
    expected = []
    for line, names in files_by_header.items():
        present = set(plain.parse_csv_line(line)) - {""}
        expected.append(
            (
                line,
                len(names),
                min(names),
                sorted(present - defined),
                sorted(defined - present),
            )
        )
    assert_rows(queries.extract_schema_drift(spark, any_dir), expected)


def test_value_validation_matches_reference(spark, any_dir, tmp_path):
    types = plain.read_field_types(any_dir)
    values = collections.defaultdict(list)
    for name, content in plain.read_landed_files(any_dir).items():
        for line_number, record in (
            plain.records(content, types) if name.endswith(".csv") else ()
        ):
            for field, value in (record or {}).items():
                values[field].append((value, name, line_number))
    invalid = {
        field: [
            location for value, *location in values[field] if value is plain.INVALID
        ]
        for field in types
    }
    expected = []
    for field, dtype in types.items():
        null_count = sum(value is None for value, *_ in values[field])
        expected.append(
            (
                field,
                dtype,
                len(values[field]),
                null_count,
                len(invalid[field]),
                len(dict(invalid[field])),
            )
        )
    tables = read_input_tables(spark, any_dir, "landed_files", "policy_dictionary")
    assert_rows(jobs.validate_values(*tables, str(tmp_path)), expected)
    written = spark.read.parquet(f"{tmp_path}/invalid_values").select(
        "field_name", "filename", "line_number"
    )
    assert_rows(
        written, [(field, *location) for field in types for location in invalid[field]]
    )


def test_ingestion_matches_reference(spark, any_dir):
    accepted = [
        row for row in plain.iter_verified_records(any_dir) if row[2] is not None
    ]
    expected = [
        (name, line_number, *map(record.get, queries.EXTRACT_COLUMNS))
        for name, line_number, record in accepted
    ]
    assert_rows(queries.ingest_verified_extracts(spark, any_dir), expected)


def test_directory_ingestion_accepts_or_quarantines_every_line(
    spark, awkward_dir, real_folder, tmp_path
):
    manifests, dictionary = read_input_tables(
        spark, awkward_dir, "manifests", "policy_dictionary"
    )
    accepted = jobs.ingest_extracts(manifests, real_folder, dictionary, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/records/outcome=rejected").filter(
        "reason != '' and line != ''"
    )
    lines = list(plain.iter_verified_records(awkward_dir))
    assert_rows(
        accepted.select("filename", "line_number"),
        [row[:2] for row in lines if row[2] is not None],
    )
    assert_rows(
        rejected.select("filename", "line_number"),
        [row[:2] for row in lines if row[2] is None],
    )


def test_directory_and_table_sources_return_same_rows(spark, awkward_dir, real_folder):
    manifests, files_table = read_input_tables(
        spark, awkward_dir, "manifests", "landed_files"
    )
    analyses = [
        lambda files: parse_extract_lines(files, piece_bytes=100).drop("modified_at"),
        lambda files: extracts.detect_schema_drift(
            extracts.filter_extracts(files), awkward.DICTIONARY
        ),
        lambda files: audit.find_unlisted_files(
            get_expected_checksums(parse_manifests(manifests)), files
        ),
    ]
    for analysis in analyses:
        assert_rows(analysis(real_folder), analysis(files_table).collect())


def test_large_extract_is_parsed_across_partitions(spark, tmp_path):
    content = "\nid\n" + "".join(
        f"{number}\r\n" if number % 7 else "\n" for number in range(3, 2000)
    )
    data_dir = write_tables(
        tmp_path, landed_files=[{"filename": "a.csv", "content": content.encode()}]
    )
    lines = parse_extract_lines(
        read_table(spark, data_dir, "landed_files"), block_lines=10
    )
    assert_rows(
        lines.select("line_number", "line"),
        [(number, str(number)) for number in range(3, 2000) if number % 7],
    )
    assert max_partition_fraction(lines) < 0.4


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    # Synthetic files truncated in the middle of a CRLF line ending.
    contents = {"header.csv": b"id\r", "record.csv": b"id\r\n1\r\n2\r"}
    files_table = spark.createDataFrame(
        list(contents.items()), "filename string, content binary"
    )
    for files in (
        files_table.withColumn("modified_at", lit(None)),
        list_files(spark, write_files(tmp_path, contents)),
    ):
        assert_rows(
            parse_extract_lines(files).select("line_number", "line"),
            [(2, "1"), (3, "2\r")],
        )
        assert_rows(
            extracts.detect_schema_drift(files, {}).select("header_line"),
            [("id",), ("id\r",)],
        )


def test_conflicting_records_match_reference(spark, any_dir):
    versions_by_id = collections.defaultdict(list)
    for name, _, record in plain.get_records_in_delivery_order(any_dir):
        versions_by_id[record["id"]].append((name, record))
    expected = []
    for record_id, versions in versions_by_id.items():
        values = {
            field: {record.get(field) for _, record in versions}
            for _, version in versions
            for field in version
        }
        if conflicting_fields := sorted(
            field for field in values if len(values[field]) > 1
        ):
            expected.append(
                (record_id, len(versions), conflicting_fields, versions[-1][0])
            )
    assert_rows(queries.conflicting_extract_records(spark, any_dir), expected)


def test_tract_summary_from_extracts_uses_latest_records(spark, any_dir, tmp_path):
    latest_by_id = {
        record["id"]: to_decimals(record)
        for _, _, record in plain.get_records_in_delivery_order(any_dir)
    }
    reference_dir = write_tables(tmp_path, policies=list(latest_by_id.values()))
    assert_matches_sql(
        queries.tract_summary_from_extracts(spark, any_dir),
        build_tract_summary_sql("policies"),
        reference_dir,
    )


def test_supports_large_dictionaries_and_arbitrary_field_names(spark, tmp_path):
    names = ["Id", "a.b", "filename", "id", "line", "outcome", "reason"]
    content = f"{','.join(names)}\n1,2,3,4,5,6,7\n0,2,3,4,5,6,8\n".encode()
    manifest = [
        {"name": "a.csv", "url": "u", "checksum": hashlib.sha256(content).hexdigest()}
    ]
    data_dir = write_tables(
        tmp_path,
        manifests=[{"manifest_id": 1, "body": json.dumps(manifest)}],
        landed_files=[{"filename": "a.csv", "content": content}],
        policy_dictionary=[
            {"field_name": name, "field_type": "integer"} for name in names
        ],
    )
    tables = read_input_tables(
        spark, data_dir, "manifests", "landed_files", "policy_dictionary"
    )
    accepted = jobs.ingest_extracts(*tables, str(tmp_path))
    assert accepted.columns[3:] == [
        "Id_1",
        "a.b",
        "filename_1",
        "id",
        "line_1",
        "outcome_1",
        "reason_1",
    ]
    assert accepted.filter("line_number = 2").first()[3:] == (1, 2, 3, 4, 5, 6, 7)
    assert_rows(
        extracts.find_conflicting_records(accepted),
        [(4, 2, ["Id_1", "reason_1"], "a.csv")],
    )

    large_dictionary = spark.range(5_000).selectExpr(
        "string(id) AS field_name", "'text' AS field_type"
    )
    assert (
        len(
            extracts.detect_schema_drift(
                tables[1], extracts.collect_dictionary_fields(large_dictionary)
            )
            .first()
            .missing_columns
        )
        == 5_000
    )
