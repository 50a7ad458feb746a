-- Continues the record prelude with the final select.
, needed AS (
    SELECT DISTINCT object_path, batch_id, sha256, size_bytes FROM labelled WHERE sha256 IS NOT NULL
),
conflicted AS (
    SELECT DISTINCT n.batch_id
    FROM needed n
    JOIN object_store s USING (object_path)
    WHERE sha256(s.content) <> n.sha256
),
kept AS (
    SELECT * FROM needed WHERE batch_id NOT IN (SELECT batch_id FROM conflicted)
)
SELECT k.object_path,
       any_value(k.sha256) AS sha256,
       any_value(k.size_bytes) AS size_bytes,
       NOT EXISTS (SELECT 1 FROM object_store s WHERE s.object_path = k.object_path) AS created
FROM kept k
GROUP BY k.object_path
