WITH last_run AS (
    SELECT * FROM catalog_runs WHERE status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC, completed_at DESC NULLS FIRST, run_id DESC) = 1
), visible AS (
    SELECT i.*, r.batch_id, r.source_path, r.started_at, r.pipeline_version, r.ingestion_method
    FROM (SELECT DISTINCT * FROM catalog_images) i JOIN last_run r ON r.run_id = i.run_id
), uses AS (
    SELECT sha256_hash, count(*) AS n FROM visible WHERE sha256_hash IS NOT NULL GROUP BY ALL
)
SELECT substr(sha256(v.batch_id || ':' || v.filename || ':' || v.row_number), 1, 24) AS image_id,
       v.batch_id, v.row_number, v.filename,
       v.source_path || '/images/' || CASE WHEN v.filename = '' THEN '<missing_filename>' ELSE v.filename END AS source_path,
       v.label, v.sha256_hash, o.object_path, o.first_seen_batch_id, coalesce(u.n, 0) AS referencing_records,
       v.validation_status, v.failure_reason, v.run_id, v.started_at, v.pipeline_version, v.ingestion_method
FROM visible v
LEFT JOIN (SELECT DISTINCT sha256_hash, object_path, first_seen_batch_id FROM object_registry) o ON o.sha256_hash = v.sha256_hash
LEFT JOIN uses u ON u.sha256_hash = v.sha256_hash
