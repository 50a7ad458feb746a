-- Continues the record prelude with the final select.
SELECT DISTINCT batch_id, filename, sha256(content) AS sha256
FROM landed_files
WHERE entry_type = 'file'
