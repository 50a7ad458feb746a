-- Continues the record prelude with the final select.
, paths AS (
    SELECT object_path, min(batch_id) AS batch_id, any_value(size_bytes) AS size_bytes
    FROM labelled WHERE sha256 IS NOT NULL GROUP BY object_path
),
new_bytes AS (
    SELECT batch_id, sum(size_bytes) AS new_bytes
    FROM paths p
    WHERE NOT EXISTS (SELECT 1 FROM object_store s WHERE s.object_path = p.object_path)
    GROUP BY batch_id
),
file_bytes AS (
    SELECT batch_id, sum(size_bytes) AS file_bytes FROM records WHERE sha256 IS NOT NULL GROUP BY batch_id
)
SELECT u.batch_id,
       CAST(coalesce(f.file_bytes, 0) AS BIGINT) AS file_bytes,
       CAST(coalesce(n.new_bytes, 0) AS BIGINT) AS new_bytes,
       CAST(coalesce(f.file_bytes, 0) - coalesce(n.new_bytes, 0) AS BIGINT) AS saved_bytes
FROM usable u
LEFT JOIN file_bytes f USING (batch_id)
LEFT JOIN new_bytes n USING (batch_id)
