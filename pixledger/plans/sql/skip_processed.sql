WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
        PARTITION BY batch_id
        ORDER BY started_at DESC, completed_at IS NULL DESC, completed_at DESC, run_id DESC) AS rn
        FROM run_ledger
        WHERE status <> 'SKIPPED_ALREADY_PROCESSED' AND NOT validate_only
    ) WHERE rn = 1
)
SELECT b.batch_id,
       CASE WHEN l.status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES') THEN 'skip' ELSE 'process' END AS decision,
       CASE WHEN l.status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES') THEN l.total_records END AS total_records,
       CASE WHEN l.status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES') THEN l.passed_records END AS passed_records,
       CASE WHEN l.status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES') THEN l.failed_records END AS failed_records
FROM landing_batches b
LEFT JOIN latest l USING (batch_id)
