SELECT batch_id,
       count(*) AS runs,
       count(*) FILTER (WHERE status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')) AS completed,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'SKIPPED_ALREADY_PROCESSED') AS skipped,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       count(*) FILTER (WHERE validate_only) AS dry_runs,
       max(status) FILTER (WHERE rn = 1) AS last_status
FROM (SELECT *, row_number() OVER (
        PARTITION BY batch_id
        ORDER BY started_at DESC, completed_at IS NULL DESC, completed_at DESC, run_id DESC) AS rn FROM run_ledger)
GROUP BY batch_id
