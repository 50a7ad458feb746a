-- Continues the record prelude with the final select.
SELECT sha256,
       list_sort(list_distinct(list(label))) AS labels,
       count(*) AS n_records,
       count(DISTINCT batch_id) AS n_batches
FROM labelled
WHERE sha256 IS NOT NULL AND label IS NOT NULL
GROUP BY sha256
HAVING count(DISTINCT label) >= 2
