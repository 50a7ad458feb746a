WITH moments AS (
    SELECT 'old' AS side, TIMESTAMP '2026-06-01' AS moment UNION ALL SELECT 'new', TIMESTAMP '2026-08-01'
), last_runs AS (
    SELECT side, run_id FROM catalog_runs JOIN moments ON completed_at::TIMESTAMP <= moment
    WHERE status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')
    QUALIFY row_number() OVER (PARTITION BY side, batch_id ORDER BY started_at DESC, completed_at DESC, run_id DESC) = 1
), present AS (
    SELECT side, sha256_hash, coalesce(list_sort(list(DISTINCT label) FILTER (label IS NOT NULL)), []) AS labels
    FROM catalog_images JOIN last_runs USING (run_id)
    WHERE validation_status = 'PASSED' AND sha256_hash IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.sha256_hash, n.sha256_hash) AS sha256_hash,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'withdrawn' ELSE 'relabelled' END AS change,
       o.labels AS old_labels, n.labels AS new_labels
FROM (SELECT * FROM present WHERE side = 'old') o FULL JOIN (SELECT * FROM present WHERE side = 'new') n ON n.sha256_hash = o.sha256_hash
WHERE o.side IS NULL OR n.side IS NULL OR o.labels != n.labels
