WITH finished AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC, completed_at DESC NULLS FIRST, run_id DESC) AS age
    FROM catalog_runs WHERE status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES')
), pairs AS (
    SELECT n.batch_id, o.run_id AS old_run_id, n.run_id AS new_run_id
    FROM finished n JOIN finished o ON o.batch_id = n.batch_id AND n.age = 1 AND o.age = 2
), records AS (
    SELECT run_id, filename, validation_status,
           row_number() OVER (PARTITION BY run_id, filename ORDER BY row_number) AS occurrence
    FROM (SELECT DISTINCT * FROM catalog_images)
), old_records AS (
    SELECT p.*, r.filename, r.occurrence, r.validation_status FROM pairs p JOIN records r ON r.run_id = p.old_run_id
), new_records AS (
    SELECT p.*, r.filename, r.occurrence, r.validation_status FROM pairs p JOIN records r ON r.run_id = p.new_run_id
)
SELECT coalesce(o.batch_id, n.batch_id) AS batch_id, coalesce(o.filename, n.filename) AS filename,
       coalesce(o.occurrence, n.occurrence) AS occurrence,
       CASE WHEN o.batch_id IS NULL THEN 'appeared' WHEN n.batch_id IS NULL THEN 'disappeared' ELSE 'verdict_changed' END AS change,
       o.validation_status AS old_status, n.validation_status AS new_status,
       coalesce(o.old_run_id, n.old_run_id) AS old_run_id, coalesce(o.new_run_id, n.new_run_id) AS new_run_id
FROM old_records o FULL JOIN new_records n
  ON o.batch_id = n.batch_id AND o.filename = n.filename AND o.occurrence = n.occurrence
WHERE o.validation_status IS DISTINCT FROM n.validation_status
