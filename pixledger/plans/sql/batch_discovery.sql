-- Continues the record prelude with the final select.
SELECT batch_id,
       error IS NULL AS usable,
       error
FROM (
    SELECT batch_id,
           CASE WHEN NOT has_manifest THEN 'missing_manifest'
                WHEN NOT has_images_dir THEN 'missing_images_dir'
                WHEN NOT regexp_full_match(regexp_replace(coalesce(manifest_header, ''), '\r$', ''),
                                           '(filename|"filename"),(label|"label")') THEN 'schema_mismatch'
           END AS error
    FROM landing_batches
)
