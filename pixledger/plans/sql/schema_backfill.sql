SELECT run_id, batch_id, status,
       coalesce(pipeline_version, '0.2.0') AS pipeline_version,
       coalesce(ingestion_method, 'local_batch_cli') AS ingestion_method
FROM run_ledger
