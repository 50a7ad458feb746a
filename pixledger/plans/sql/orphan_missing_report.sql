-- Continues the record prelude with the final select.
, dup AS (
    SELECT batch_id, row_number,
           row_number > min(row_number) OVER (PARTITION BY batch_id, filename) AS repeated
    FROM records
),
per_batch AS (
    SELECT r.batch_id,
           count(*) FILTER (WHERE r.metadata_present) AS manifest_records,
           count(*) FILTER (WHERE r.metadata_present AND NOT r.file_exists) AS missing,
           count(*) FILTER (WHERE NOT r.metadata_present) AS orphans,
           count(*) FILTER (WHERE r.filename = '') AS blank_names,
           count(*) FILTER (WHERE d.repeated) AS repeated_names
    FROM records r
    JOIN dup d USING (batch_id, row_number)
    GROUP BY r.batch_id
),
file_counts AS (
    SELECT batch_id, count(*) AS files FROM files GROUP BY batch_id
)
SELECT u.batch_id,
       CAST(coalesce(p.manifest_records, 0) AS BIGINT) AS manifest_records,
       CAST(coalesce(f.files, 0) AS BIGINT) AS files,
       CAST(coalesce(p.missing, 0) AS BIGINT) AS missing,
       CAST(coalesce(p.orphans, 0) AS BIGINT) AS orphans,
       CAST(coalesce(p.blank_names, 0) AS BIGINT) AS blank_names,
       CAST(coalesce(p.repeated_names, 0) AS BIGINT) AS repeated_names
FROM usable u
LEFT JOIN per_batch p USING (batch_id)
LEFT JOIN file_counts f USING (batch_id)
