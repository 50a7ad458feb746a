-- Continues the record prelude with the final select.
SELECT batch_id, row_number,
       coalesce(label_raw, '') <> '' AS label_present,
       coalesce(label_raw, '') <> '' AND label IS NOT NULL AS label_is_integer,
       coalesce(label_raw, '') <> '' AND label IS NOT NULL AND label BETWEEN 0 AND 9 AS label_in_range
FROM labelled
