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
created AS (
    SELECT object_path, any_value(size_bytes) AS bytes
    FROM needed
    WHERE batch_id NOT IN (SELECT batch_id FROM conflicted)
      AND object_path NOT IN (SELECT object_path FROM object_store)
    GROUP BY object_path
),
everything AS (
    SELECT object_path, CAST(octet_length(content) AS BIGINT) AS bytes, FALSE AS new FROM object_store
    UNION ALL
    SELECT object_path, bytes, TRUE AS new FROM created
)
SELECT regexp_extract(object_path, '^objects/([^/]*)/', 1) AS prefix,
       count(*) AS objects,
       CAST(sum(bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE new) AS new_objects
FROM everything
GROUP BY 1
