WITH last_run AS (
    SELECT * FROM catalog_runs WHERE status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC, completed_at DESC NULLS FIRST, run_id DESC) = 1
), images AS (
    SELECT sha256_hash, count(*) AS n_records, CASE WHEN count(DISTINCT label) = 1 THEN max(label) END AS label
    FROM (SELECT DISTINCT * FROM catalog_images) WHERE run_id IN (SELECT run_id FROM last_run)
    AND validation_status = 'PASSED' AND sha256_hash IS NOT NULL GROUP BY ALL
)
SELECT sha256_hash, label, n_records,
       CASE WHEN label IS NULL THEN 'label_unclear'
            WHEN sha256_hash NOT IN (SELECT sha256(content) FROM object_store WHERE content IS NOT NULL) THEN 'bytes_lost'
            ELSE 'exported' END AS status
FROM images
