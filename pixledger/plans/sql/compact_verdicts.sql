-- Compact verdicts of every record, continuing the record prelude: header readability of each
-- file (signature, 13-byte IHDR, CRC-32 of its type and data folded over a 256-entry table from
-- the reflected polynomial 0xEDB88320), then the ordered reason codes and PASS or FAIL.
, bits(n, i, c) AS (
    SELECT n, 0, CAST(n AS BIGINT) FROM range(256) t(n)
    UNION ALL
    SELECT n, i + 1, CASE WHEN c & 1 = 1 THEN xor(c >> 1, 3988292384) ELSE c >> 1 END
    FROM bits
    WHERE i < 8
),
crc_table AS (
    SELECT n, c FROM bits WHERE i = 8
),
file_hex AS (
    SELECT DISTINCT f.batch_id, f.filename, hex(coalesce(l.content, ''::BLOB)) AS h
    FROM files f
    JOIN landed_files l ON l.batch_id = f.batch_id AND l.filename = f.filename AND l.entry_type = 'file'
),
candidates AS (
    SELECT * FROM file_hex
    WHERE length(h) >= 66
      AND substr(h, 1, 16) = '89504E470D0A1A0A'
      AND substr(h, 17, 8) = '0000000D'
      AND substr(h, 25, 8) = '49484452'
),
fold(batch_id, filename, k, crc) AS (
    SELECT batch_id, filename, 0, CAST(4294967295 AS BIGINT) FROM candidates
    UNION ALL
    SELECT f.batch_id, f.filename, f.k + 1, xor(t.c, f.crc >> 8)
    FROM fold f
    JOIN candidates c ON c.batch_id = f.batch_id AND c.filename = f.filename
    JOIN crc_table t ON t.n = xor(f.crc, ('0x' || substr(c.h, 25 + 2 * f.k, 2))::BIGINT) & 255
    WHERE f.k < 17
),
readable AS (
    SELECT c.batch_id, c.filename,
           ('0x' || substr(c.h, 33, 8))::BIGINT AS width,
           ('0x' || substr(c.h, 41, 8))::BIGINT AS height
    FROM fold f
    JOIN candidates c ON c.batch_id = f.batch_id AND c.filename = f.filename
    WHERE f.k = 17 AND xor(f.crc, 4294967295) = ('0x' || substr(c.h, 59, 8))::BIGINT
),
flagged AS (
    SELECT l.*,
           r.filename IS NOT NULL AS header_readable,
           r.width, r.height,
           l.row_number > min(l.row_number) OVER (PARTITION BY l.batch_id, l.filename) AS dup_filename,
           CASE WHEN l.file_exists
                THEN l.sha256 IS NOT NULL AND l.row_number > min(l.row_number) OVER (PARTITION BY l.batch_id, l.file_exists, l.sha256)
           END AS dup_content
    FROM labelled l
    LEFT JOIN readable r ON l.file_exists AND r.batch_id = l.batch_id AND r.filename = l.filename
),
compact AS (
    SELECT *,
           list_filter([
               CASE WHEN NOT metadata_present THEN 'metadata_missing_for_image_file' END,
               CASE WHEN filename = '' THEN 'filename_missing' END,
               CASE WHEN dup_filename THEN 'duplicate_filename_in_batch' END,
               CASE WHEN coalesce(label_raw, '') = '' THEN 'label_missing'
                    WHEN label IS NULL THEN 'label_not_integer'
                    WHEN label NOT BETWEEN 0 AND 9 THEN 'label_out_of_range' END,
               CASE WHEN NOT file_exists THEN 'image_file_missing' END,
               CASE WHEN file_exists AND dup_content THEN 'duplicate_content_hash_in_batch' END,
               CASE WHEN file_exists AND NOT header_readable THEN 'image_not_readable'
                    WHEN file_exists AND (width <> 28 OR height <> 28) THEN 'invalid_dimensions' END
           ], lambda x: x IS NOT NULL) AS reason_codes
    FROM flagged
),
compact_counts AS (
    SELECT batch_id,
           CAST(count(*) AS BIGINT) AS total_records,
           CAST(count(*) FILTER (WHERE len(reason_codes) = 0) AS BIGINT) AS passed_records
    FROM compact
    GROUP BY batch_id
),
latest_real_run AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY batch_id
            ORDER BY started_at DESC, completed_at IS NULL DESC, completed_at DESC, run_id DESC) AS rn
        FROM run_ledger
        WHERE status <> 'SKIPPED_ALREADY_PROCESSED' AND NOT validate_only
    ) WHERE rn = 1
),
decisions AS (
    SELECT b.batch_id,
           u.batch_id IS NOT NULL AS usable,
           coalesce(r.status IN ('COMPLETED', 'COMPLETED_WITH_FAILURES'), FALSE) AS done,
           r.total_records AS done_total, r.passed_records AS done_passed, r.failed_records AS done_failed
    FROM landing_batches b
    LEFT JOIN usable u USING (batch_id)
    LEFT JOIN latest_real_run r USING (batch_id)
)
