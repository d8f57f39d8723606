"""Sequential pure-Python reference implementation of the download validation checks."""

import csv
import hashlib
import json
import re
from collections.abc import Iterator
from datetime import date

from tests.tables import read_rows

INVALID = object()

# Checksum algorithms that a download manifest may specify.
ALGORITHMS = (
    "md5",
    "sha1",
    "sha224",
    "sha256",
    "sha384",
    "sha512",
    "sha3_256",
    "blake2b",
)


def validate_manifest(body: str) -> tuple[str, int | None, int | None]:
    """Return the manifest's validation status, its entry count and the index of its first invalid entry."""
    try:
        entries = json.loads(body, parse_constant=int)
    except ValueError:
        return "not_json", None, None
    if not isinstance(entries, list):
        return "not_array", None, None
    for index, entry in enumerate(entries):
        if not isinstance(entry, dict):
            return "not_object", len(entries), index
        for required_key in ("name", "url"):
            if entry.get(required_key) is None:
                return f"missing_{required_key}", len(entries), index
        if _filename(entry).startswith("/") or ".." in _filename(entry).split("/"):
            return "unsafe_path", len(entries), index
    return "valid", len(entries), None


def read_manifest_entries(data_dir: str) -> dict[int, list[dict]]:
    """Return the entries of each valid manifest, keyed by manifest ID."""
    valid_manifests = [
        row
        for row in read_rows(data_dir, "manifests")
        if validate_manifest(row["body"])[0] == "valid"
    ]
    return {
        row["manifest_id"]: [
            entry | {"filename": _filename(entry)} for entry in json.loads(row["body"])
        ]
        for row in valid_manifests
    }


def read_landed_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["filename"]: row["content"] for row in read_rows(data_dir, "landed_files")
    }


def verify(entry: dict, content: bytes | None) -> tuple[str, str | None]:
    """Check content against a manifest entry's checksum and return the verification status and digest."""
    algorithm = (
        "sha256"
        if entry.get("checksum_algorithm") is None
        else entry["checksum_algorithm"].lower()
    )
    if content is None:
        return "missing", None
    if not entry.get("checksum"):
        return "unchecked", None
    if algorithm not in ALGORITHMS:
        return "unverifiable", None
    digest = hashlib.new(algorithm, content).hexdigest()
    return "ok" if digest == entry["checksum"].lower() else "mismatch", digest


def audit(data_dir: str) -> Iterator[tuple]:
    landed = read_landed_files(data_dir)
    for manifest_id, entries in read_manifest_entries(data_dir).items():
        for index, entry in enumerate(entries):
            name = entry["filename"]
            status, digest = verify(entry, landed.get(name))
            yield manifest_id, index, name, name in landed, digest, status not in (
                "ok",
                "unchecked",
            ), status


def sync(data_dir: str, downloads: dict[str, bytes]) -> list[tuple]:
    """Sync every valid manifest, updating ``downloads`` in place, and return one status row per entry."""
    landed, rows = read_landed_files(data_dir), []
    remote_files = {
        row["url"]: row["content"]
        for row in read_rows(data_dir, "remote_files")
        if row["http_status"] == 200
    }
    for manifest_id, entries in read_manifest_entries(data_dir).items():
        status = None
        for index, entry in enumerate(entries):
            path = f"{manifest_id}/{entry['filename']}"
            size = 0
            if status in ("skipped", "fetch_failed", "mismatch"):
                status = "skipped"
            elif verify(entry, downloads.get(path, landed.get(entry["filename"])))[
                0
            ] in ("ok", "unchecked"):
                status = "cached"
            elif (content := remote_files.get(entry["url"])) is None:
                status = "fetch_failed"
            else:
                downloads[path], size = content, len(content)
                status = (
                    "mismatch"
                    if verify(entry, content)[0] == "mismatch"
                    else "downloaded"
                )
            rows.append((manifest_id, index, entry["filename"], status, size))
    return rows


def refresh(data_dir: str) -> Iterator[tuple]:
    """Yield a summary row for each file after syncing all valid manifests into one directory."""
    landed = read_landed_files(data_dir)
    downloads = {}
    manifests = read_manifest_entries(data_dir)
    types = read_field_types(data_dir)
    last_writers = {
        row[2]: row[0]
        for row in sorted(sync(data_dir, downloads))
        if row[3] in ("downloaded", "mismatch")
    }
    files = landed | {
        name: downloads[f"{manifest_id}/{name}"]
        for name, manifest_id in last_writers.items()
    }
    entries = [entry for manifest in manifests.values() for entry in manifest]
    verified = {
        entry["filename"]
        for entry in entries
        if verify(entry, files.get(entry["filename"]))[0] == "ok"
    }
    for name, content in files.items():
        origin = (
            "kept"
            if name not in last_writers
            else "replaced" if name in landed else "added"
        )
        counts = (None, None)
        if name in verified and name.endswith(".csv"):
            is_valid = [
                record is not None and INVALID not in record.values()
                for _, record in records(content, types)
            ]
            counts = is_valid.count(True), is_valid.count(False)
        digest = hashlib.sha3_512(content).hexdigest()
        yield name, origin, last_writers.get(name), len(
            content
        ), digest, name in verified, *counts


def read_field_types(data_dir: str) -> dict[str, str]:
    return {
        row["field_name"]: row["field_type"]
        for row in read_rows(data_dir, "policy_dictionary")
    }


def get_non_empty_lines(content: bytes) -> list[tuple[int, str]]:
    lines = (
        content.decode("utf-8-sig", errors="replace").replace("\r\n", "\n").split("\n")
    )
    return [(line_no, line) for line_no, line in enumerate(lines, start=1) if line]


def parse_csv_line(line: str) -> list[str]:
    return next(csv.reader([line]))


def records(content: bytes, types: dict[str, str]) -> Iterator[tuple[int, dict | None]]:
    """Yield (line number, record) for each CSV data line.

    The record maps data dictionary fields to parsed values, or is None if the line has the wrong number of fields.
    """
    lines = get_non_empty_lines(content)
    for line_no, line in lines[1:]:
        header, values = parse_csv_line(lines[0][1]), parse_csv_line(line)
        if len(values) == len(header):
            yield line_no, {
                name: _parse(values[header.index(name)], types[name])
                for name in types
                if name in header
            }
        else:
            yield line_no, None


def iter_verified_records(data_dir: str) -> Iterator[tuple[str, int, dict | None]]:
    """Yield (filename, line number, record) for each data line of the verified CSVs. Rejected records are None."""
    landed = read_landed_files(data_dir)
    types = read_field_types(data_dir)
    for name in {
        row[2] for row in audit(data_dir) if row[-1] == "ok" and row[2].endswith(".csv")
    }:
        for line_no, record in records(landed[name], types):
            yield name, line_no, (
                None if record is None or INVALID in record.values() else record
            )


def _filename(entry: dict) -> str:
    return str(entry["name"] if entry.get("filename") is None else entry["filename"])


def _parse(text: str, field_type: str):
    if not text or field_type == "text":
        return text or None
    if field_type in ("integer", "bigint") and re.fullmatch("-?[0-9]+", text):
        limit = 2 ** (31 if field_type == "integer" else 63)
        return int(text) if -limit <= int(text) < limit else INVALID
    if field_type == "decimal" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return float(text)
    if field_type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return INVALID
    return (
        text == "true"
        if field_type == "boolean" and text in ("true", "false")
        else INVALID
    )


def get_records_in_delivery_order(data_dir: str) -> list[tuple]:
    """Return the valid records with a non-null ID, sorted by file modification time, filename and line number."""
    modified_at = {
        row["filename"]: row["modified_at"]
        for row in read_rows(data_dir, "landed_files")
    }
    rows_with_id = [
        row
        for row in iter_verified_records(data_dir)
        if row[2] and row[2].get("id") is not None
    ]
    return sorted(rows_with_id, key=lambda row: (modified_at[row[0]], *row[:2]))
