-- Continues the compact verdict prelude with the final select.
SELECT batch_id, code AS reason_code, count(*) AS records
FROM (SELECT batch_id, unnest(reason_codes) AS code FROM compact)
GROUP BY batch_id, code
