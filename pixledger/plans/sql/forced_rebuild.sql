-- Continues the compact verdict prelude with the final select.
SELECT d.batch_id,
       CASE WHEN NOT d.usable THEN 'FAILED'
            WHEN coalesce(n.total_records, 0) > coalesce(n.passed_records, 0) THEN 'COMPLETED_WITH_FAILURES'
            ELSE 'COMPLETED' END AS status,
       CAST(CASE WHEN NOT d.usable THEN 0 ELSE coalesce(n.total_records, 0) END AS BIGINT) AS total_records,
       CAST(CASE WHEN NOT d.usable THEN 0 ELSE coalesce(n.passed_records, 0) END AS BIGINT) AS passed_records,
       CAST(CASE WHEN NOT d.usable THEN 0
                 ELSE coalesce(n.total_records, 0) - coalesce(n.passed_records, 0) END AS BIGINT) AS failed_records
FROM decisions d
LEFT JOIN compact_counts n USING (batch_id)
