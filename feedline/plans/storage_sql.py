"""Expected-result SQL (DuckDB dialect) for the copy-verification jobs, over the listings
registered as views ``source_objects`` and ``sink_objects``."""

VERIFY_COPY_SQL = """
SELECT s.folder, s.name, s.size_bytes AS source_bytes, k.size_bytes AS sink_bytes,
       CASE WHEN k.name IS NULL THEN 'MISSING' WHEN k.size_bytes <> s.size_bytes THEN 'SIZE_MISMATCH' ELSE 'OK' END AS status
FROM source_objects s LEFT JOIN sink_objects k ON s.folder = k.folder AND s.name = k.name
ORDER BY s.folder, s.name"""

MISSING_IN_SINK_SQL = """
SELECT folder, name, size_bytes, modified_at FROM source_objects s
WHERE NOT EXISTS (SELECT 1 FROM sink_objects k WHERE k.folder = s.folder AND k.name = s.name)"""

SINK_ONLY_FILES_SQL = """
SELECT folder, name, size_bytes, modified_at FROM sink_objects k
WHERE NOT EXISTS (SELECT 1 FROM source_objects s WHERE k.folder = s.folder AND k.name = s.name)"""

_HASH_STATUS = """CASE WHEN k.name IS NULL THEN 'MISSING'
            WHEN k.size_bytes <> s.size_bytes THEN 'SIZE_MISMATCH'
            WHEN s.content_md5 IS NOT NULL AND k.content_md5 IS NOT NULL AND lower(s.content_md5) <> lower(k.content_md5) THEN 'CONTENT_MISMATCH'
            WHEN s.content_md5 IS NULL OR k.content_md5 IS NULL THEN 'UNVERIFIED'
            ELSE 'OK' END"""

COPY_HASH_VERIFY_SQL = f"""
SELECT s.folder, s.name, s.size_bytes, {_HASH_STATUS} AS status
FROM source_objects s LEFT JOIN sink_objects k ON s.folder = k.folder AND s.name = k.name"""

RECOPY_PLAN_SQL = f"""
SELECT folder, name, status AS reason, size_bytes FROM ({COPY_HASH_VERIFY_SQL}) c
WHERE status IN ('MISSING', 'SIZE_MISMATCH', 'CONTENT_MISMATCH')"""

FOLDER_COPY_SUMMARY_SQL = f"""
WITH v AS ({VERIFY_COPY_SQL}), f AS (
  SELECT folder, CAST(count(*) AS BIGINT) AS files, CAST(sum(source_bytes) AS BIGINT) AS bytes,
         CAST(count(*) FILTER (WHERE status = 'MISSING') AS BIGINT) AS missing_files,
         CAST(coalesce(sum(source_bytes) FILTER (WHERE status = 'MISSING'), 0) AS BIGINT) AS missing_bytes,
         CAST(count(*) FILTER (WHERE status = 'SIZE_MISMATCH') AS BIGINT) AS mismatched_files,
         coalesce(sum(source_bytes) FILTER (WHERE status = 'SIZE_MISMATCH'), 0) AS mm_bytes
  FROM v GROUP BY folder
), x AS (SELECT folder, count(*) AS n FROM ({SINK_ONLY_FILES_SQL}) GROUP BY folder)
SELECT f.folder, files, bytes, missing_files, missing_bytes, mismatched_files,
       CAST(coalesce(x.n, 0) AS BIGINT) AS sink_only_files,
       CASE WHEN bytes = 0 THEN 1.0 ELSE 1.0 - (missing_bytes + mm_bytes) / bytes END AS copied_share
FROM f LEFT JOIN x ON f.folder = x.folder"""

COPY_VERDICT_SQL = f"""
WITH v AS ({VERIFY_COPY_SQL}), s AS (
  SELECT folder, count(*) AS source_files, count(*) FILTER (WHERE status <> 'OK') AS failures FROM v GROUP BY folder
), k AS (SELECT folder, count(*) AS sink_files FROM sink_objects GROUP BY folder)
SELECT coalesce(s.folder, k.folder) AS folder, CAST(coalesce(source_files, 0) AS BIGINT) AS source_files,
       CAST(coalesce(sink_files, 0) AS BIGINT) AS sink_files, CAST(coalesce(failures, 0) AS BIGINT) AS failures,
       coalesce(source_files, 0) > 0 AND coalesce(failures, 0) = 0 AS passed
FROM s FULL JOIN k ON s.folder = k.folder"""

BASENAME_COLLISIONS_SQL = """
SELECT f.folder, o.name, CAST(count(*) AS BIGINT) AS copies, list_sort(list(o.path)) AS paths
FROM (SELECT DISTINCT folder FROM source_objects) f JOIN source_objects o ON starts_with(o.path, f.folder || '/')
GROUP BY f.folder, o.name HAVING count(*) >= 2"""

QUERIES = {
    "verify_copy": VERIFY_COPY_SQL,
    "missing_in_sink": MISSING_IN_SINK_SQL,
    "sink_only_files": SINK_ONLY_FILES_SQL,
    "copy_hash_verify": COPY_HASH_VERIFY_SQL,
    "recopy_plan": RECOPY_PLAN_SQL,
    "folder_copy_summary": FOLDER_COPY_SUMMARY_SQL,
    "copy_verdict": COPY_VERDICT_SQL,
    "basename_collisions": BASENAME_COLLISIONS_SQL,
}
