-- Continues the record prelude with the final select.
SELECT sha256,
       count(DISTINCT batch_id) AS n_batches,
       list_sort(list_distinct(list(batch_id))) AS batch_ids,
       count(*) AS n_records
FROM records
WHERE sha256 IS NOT NULL
GROUP BY sha256
HAVING count(DISTINCT batch_id) >= 2
