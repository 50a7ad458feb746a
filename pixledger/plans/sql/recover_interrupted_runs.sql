WITH current_runs AS (
    SELECT batch_id, run_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY batch_id
            ORDER BY started_at DESC, completed_at IS NULL DESC, completed_at DESC, run_id DESC) AS rn
        FROM run_ledger
        WHERE status <> 'SKIPPED_ALREADY_PROCESSED'
    )
    WHERE rn = 1
)
SELECT r.run_id,
       r.batch_id,
       'FAILED' AS new_status,
       coalesce(r.run_id = c.run_id, FALSE) AS needs_rerun
FROM run_ledger r
LEFT JOIN current_runs c USING (batch_id)
WHERE r.status = 'RUNNING' AND r.completed_at IS NULL
