-- Continues the record prelude with the final select.
SELECT sha256, count(*) AS record_count
FROM records
WHERE sha256 IS NOT NULL
GROUP BY sha256
HAVING count(*) >= 2
