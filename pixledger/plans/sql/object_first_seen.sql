-- Continues the record prelude with the final select.
SELECT sha256 AS sha256_hash, object_path, filename AS original_filename,
       batch_id AS first_seen_batch_id, image_id AS first_seen_image_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY sha256 ORDER BY batch_id, row_number) AS rn
    FROM labelled
    WHERE sha256 IS NOT NULL
)
WHERE rn = 1
