-- Continues the record prelude with the final select.
, needed AS (
    SELECT DISTINCT object_path, batch_id, sha256 FROM labelled WHERE sha256 IS NOT NULL
),
conflicted AS (
    SELECT DISTINCT n.batch_id
    FROM needed n
    JOIN object_store s USING (object_path)
    WHERE sha256(s.content) <> n.sha256
),
first_seen AS (
    SELECT sha256 AS sha256_hash, object_path
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sha256 ORDER BY batch_id, row_number) AS rn
        FROM labelled
        WHERE sha256 IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM conflicted)
    )
    WHERE rn = 1
),
objects AS (
    SELECT sha256_hash, object_path FROM object_registry
    UNION ALL
    SELECT f.sha256_hash, f.object_path
    FROM first_seen f
    WHERE f.sha256_hash NOT IN (SELECT sha256_hash FROM object_registry)
),
refs AS (
    SELECT sha256 AS sha256_hash, count(*) AS n FROM records WHERE sha256 IS NOT NULL GROUP BY sha256
)
SELECT o.sha256_hash,
       substr(o.sha256_hash, 1, 12) AS hash_prefix,
       o.object_path,
       CAST(coalesce(r.n, 0) AS BIGINT) AS referencing_records
FROM objects o
LEFT JOIN refs r USING (sha256_hash)
ORDER BY referencing_records DESC, hash_prefix, o.sha256_hash
LIMIT 20
