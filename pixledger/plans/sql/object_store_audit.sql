WITH registered AS (
    SELECT DISTINCT object_path FROM object_registry
),
stored AS (
    SELECT object_path, sha256(content) AS stored_sha256 FROM object_store
),
paths AS (
    SELECT object_path FROM registered UNION SELECT object_path FROM stored
)
SELECT p.object_path,
       r.object_path IS NOT NULL AS registered,
       s.object_path IS NOT NULL AS stored,
       substr(regexp_extract(p.object_path, '[^/]*$'), 1, 64) AS path_hash,
       CASE WHEN r.object_path IS NOT NULL AND s.object_path IS NULL THEN 'missing_file'
            WHEN s.object_path IS NOT NULL
                 AND s.stored_sha256 <> substr(regexp_extract(p.object_path, '[^/]*$'), 1, 64) THEN 'hash_mismatch'
            WHEN s.object_path IS NOT NULL AND r.object_path IS NULL THEN 'unregistered'
            ELSE 'ok'
       END AS state
FROM paths p
LEFT JOIN registered r USING (object_path)
LEFT JOIN stored s USING (object_path)
