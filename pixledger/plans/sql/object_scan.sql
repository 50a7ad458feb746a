-- Continues the record prelude with the final select.
SELECT DISTINCT batch_id, filename,
       landing_root || '/' || batch_id || '/images/' || filename AS source_path,
       CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM landed_files
JOIN usable USING (batch_id)
WHERE entry_type = 'file'
