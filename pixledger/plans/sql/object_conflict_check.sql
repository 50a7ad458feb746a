-- Continues the record prelude with the final select.
, needed AS (
    SELECT DISTINCT object_path, batch_id, sha256 FROM labelled WHERE sha256 IS NOT NULL
),
stored AS (
    SELECT object_path, sha256(content) AS stored_sha256 FROM object_store
)
SELECT n.object_path,
       any_value(s.stored_sha256) AS stored_sha256,
       list_sort(list_distinct(list(n.batch_id))) AS batch_ids
FROM needed n
JOIN stored s USING (object_path)
WHERE s.stored_sha256 <> n.sha256
GROUP BY n.object_path
