SELECT batch_id, status, total_records, passed_records, failed_records,
       started_at, completed_at, input_dir, output_dir
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY batch_id
        ORDER BY started_at DESC, completed_at IS NULL DESC, completed_at DESC, run_id DESC) AS rn
    FROM run_ledger
    WHERE status <> 'SKIPPED_ALREADY_PROCESSED'
)
WHERE rn = 1
