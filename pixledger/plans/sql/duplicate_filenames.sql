-- Continues the record prelude with the final select.
SELECT batch_id, row_number,
       row_number > min(row_number) OVER (PARTITION BY batch_id, filename) AS is_duplicate
FROM records
