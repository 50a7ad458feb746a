-- Continues the record prelude with the final select.
SELECT f.batch_id, f.filename,
       CAST(floor((epoch_us(f.modified_at) - epoch_us(b.landed_at)) / 1000000.0) AS BIGINT) AS lateness_seconds,
       EXISTS (SELECT 1 FROM manifest m WHERE m.batch_id = f.batch_id AND m.filename = f.filename) AS named_in_manifest
FROM all_files f
JOIN landing_batches b USING (batch_id)
WHERE f.modified_at > b.landed_at
