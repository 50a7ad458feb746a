WITH runs AS (
    SELECT *, lag(run_id) OVER (PARTITION BY batch_id ORDER BY started_at, completed_at NULLS LAST, run_id) AS replaced
    FROM (SELECT DISTINCT * FROM catalog_runs) WHERE status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')
), uses AS (
    SELECT run_id, sha256_hash, count(*) AS n FROM (SELECT DISTINCT * FROM catalog_images)
    WHERE sha256_hash IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT run_id, started_at, completed_at, sha256_hash, sum(change) AS change
    FROM (
        SELECT r.run_id, started_at, completed_at, sha256_hash, n AS change FROM runs r JOIN uses u ON u.run_id = r.run_id
        UNION ALL
        SELECT r.run_id, started_at, completed_at, sha256_hash, -n FROM runs r JOIN uses u ON u.run_id = r.replaced
    ) GROUP BY ALL
), counts AS (
    SELECT *, sum(change) OVER (PARTITION BY sha256_hash ORDER BY started_at, completed_at NULLS LAST, run_id) AS n FROM changes
), totals AS (
    SELECT sha256_hash, sum(change) AS n, max(started_at) FILTER (n = 0 AND change < 0) AS emptied_at FROM counts GROUP BY ALL
)
SELECT o.sha256_hash, coalesce(t.n, 0)::BIGINT AS referencing_records, CASE WHEN t.n = 0 THEN emptied_at END AS unused_since
FROM (SELECT DISTINCT sha256_hash FROM object_registry) o LEFT JOIN totals t ON t.sha256_hash = o.sha256_hash
