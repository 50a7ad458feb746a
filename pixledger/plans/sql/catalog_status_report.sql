WITH ranked AS (
    SELECT *, status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES') AS done,
           row_number() OVER (PARTITION BY batch_id, status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')
                              ORDER BY started_at DESC, completed_at DESC NULLS FIRST, run_id DESC) AS age
    FROM (SELECT DISTINCT * FROM catalog_runs)
), written AS (
    SELECT run_id, count(*) FILTER (WHERE validation_status = 'PASSED') AS ok,
           count(*) FILTER (WHERE validation_status IS DISTINCT FROM 'PASSED') AS bad
    FROM (SELECT DISTINCT * FROM catalog_images) GROUP BY run_id
), counted AS (
    SELECT r.*, coalesce(w.ok, 0) AS ok, coalesce(w.bad, 0) AS bad FROM ranked r LEFT JOIN written w ON w.run_id = r.run_id
), leftovers AS (
    SELECT batch_id, coalesce(sum(ok + bad) FILTER (WHERE NOT done), 0)::BIGINT AS leftover_records FROM counted GROUP BY batch_id
)
SELECT l.batch_id, c.run_id, coalesce(c.ok, 0) AS passed_records, coalesce(c.bad, 0) AS failed_records,
       c.total_records = c.ok + c.bad AND c.passed_records = c.ok AND c.failed_records = c.bad AS consistent,
       l.leftover_records
FROM leftovers l LEFT JOIN counted c ON c.batch_id = l.batch_id AND c.done AND c.age = 1
