-- Continues the record prelude with the final select.
SELECT batch_id, row_number, sha256,
       sha256 IS NOT NULL AND row_number > min(row_number) OVER (PARTITION BY batch_id, sha256) AS is_duplicate
FROM records
WHERE file_exists
