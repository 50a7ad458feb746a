SELECT run_id, batch_id, status, validate_only, force, total_records, passed_records, failed_records,
       started_at, completed_at, error_message, pipeline_version, ingestion_method
FROM run_ledger
ORDER BY started_at DESC, run_id
LIMIT 20
