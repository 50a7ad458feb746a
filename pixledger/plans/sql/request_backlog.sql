WITH last AS (
    SELECT batch_id, status AS last_status
    FROM (SELECT *, row_number() OVER (
        PARTITION BY batch_id
        ORDER BY started_at DESC, completed_at IS NULL DESC, completed_at DESC, run_id DESC) AS rn FROM run_ledger)
    WHERE rn = 1
)
SELECT q.batch_id,
       count(DISTINCT q.request_id) AS requests,
       min(q.requested_at) AS first_requested_at,
       any_value(l.last_status) AS last_status
FROM batch_requests q
JOIN landing_batches b USING (batch_id)
LEFT JOIN last l USING (batch_id)
WHERE NOT EXISTS (
    SELECT 1 FROM run_ledger r
    WHERE r.batch_id = q.batch_id
      AND r.status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')
      AND NOT r.validate_only
)
GROUP BY q.batch_id
