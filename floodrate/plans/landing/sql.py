"""Download manifest checks in DuckDB SQL. Audits are omitted because DuckDB lacks most of the hash algorithms."""

_ELEMENTS = """
SELECT manifest_id, (generate_subscripts(elements, 1) - 1)::INT AS entry_index, unnest(elements) AS element
FROM (
    SELECT manifest_id, json_extract(body, '$[*]') AS elements
    FROM (SELECT manifest_id, if(json_valid(body), body, 'null') AS body FROM manifests))"""

_ENTRIES = f"""
SELECT manifest_id, entry_index, element ->> 'name' AS name, element ->> 'url' AS url,
    coalesce(element ->> 'filename', name) AS filename, nullif(element ->> 'checksum', '') AS checksum,
    coalesce(element ->> 'checksum_algorithm', 'sha256') AS checksum_algorithm,
    CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object' WHEN name IS NULL THEN 'missing_name'
        WHEN url IS NULL THEN 'missing_url'
        WHEN filename[1] = '/' OR list_contains(string_split(filename, '/'), '..') THEN 'unsafe_path' END AS fault
FROM ({_ELEMENTS})"""

MANIFEST_STATUS = f"""
WITH faults AS (
    SELECT manifest_id, arg_min(fault, entry_index) AS fault, min(entry_index) AS bad_entry_index
    FROM ({_ENTRIES}) WHERE fault IS NOT NULL GROUP BY ALL)
SELECT manifest_id,
    CASE WHEN NOT json_valid(body) THEN 'not_json' WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
        ELSE coalesce(fault, 'valid') END AS status,
    CASE WHEN status NOT IN ('not_json', 'not_array') THEN json_array_length(body)::INT END AS entry_count,
    bad_entry_index
FROM manifests LEFT JOIN faults USING (manifest_id)"""

MANIFEST_ENTRIES = f"""
SELECT * EXCLUDE (fault) FROM ({_ENTRIES}) QUALIFY count(fault) OVER (PARTITION BY manifest_id) = 0"""

CONFLICTS = f"""
WITH entries AS ({MANIFEST_ENTRIES}),
disputed AS (
    SELECT filename FROM entries a JOIN entries b USING (filename)
    WHERE lower(a.checksum_algorithm) = lower(b.checksum_algorithm) AND lower(a.checksum) <> lower(b.checksum))
SELECT filename, count(*) AS entry_count, count(DISTINCT manifest_id) AS manifest_count,
    count(DISTINCT url) AS url_count, filename IN (FROM disputed) AS checksum_conflict
FROM entries GROUP BY filename HAVING url_count > 1 OR filename IN (FROM disputed)"""

UNLISTED_FILES = f"""
WITH listed AS (SELECT * FROM landed_files SEMI JOIN ({MANIFEST_ENTRIES}) USING (filename))
SELECT filename, octet_length(content) AS size_bytes,
    (SELECT min(listed.filename) FROM listed WHERE listed.content = f.content AND f.content <> '') AS copy_of
FROM landed_files f ANTI JOIN listed USING (filename)"""
