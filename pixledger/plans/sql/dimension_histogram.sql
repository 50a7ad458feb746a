-- Width and height of every regular landed file whose PNG header opens: the 8-byte signature,
-- a 13-byte IHDR chunk and a correct CRC over its type and data. The CRC-32 is folded byte by
-- byte over a 256-entry table built from the reflected polynomial 0xEDB88320 (3988292384).
WITH RECURSIVE bits(n, i, c) AS (
    SELECT n, 0, CAST(n AS BIGINT) FROM range(256) t(n)
    UNION ALL
    SELECT n, i + 1, CASE WHEN c & 1 = 1 THEN xor(c >> 1, 3988292384) ELSE c >> 1 END
    FROM bits
    WHERE i < 8
),
crc_table AS (
    SELECT n, c FROM bits WHERE i = 8
),
files AS (
    SELECT DISTINCT batch_id, filename, hex(coalesce(content, ''::BLOB)) AS h
    FROM landed_files
    WHERE entry_type = 'file'
),
candidates AS (
    SELECT * FROM files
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
    SELECT f.batch_id, f.filename
    FROM fold f
    JOIN candidates c ON c.batch_id = f.batch_id AND c.filename = f.filename
    WHERE f.k = 17 AND xor(f.crc, 4294967295) = ('0x' || substr(c.h, 59, 8))::BIGINT
),
dimensions AS (
    SELECT f.batch_id, f.filename,
           CASE WHEN r.filename IS NOT NULL THEN TRY_CAST(('0x' || substr(f.h, 33, 8))::BIGINT AS INTEGER) END AS width,
           CASE WHEN r.filename IS NOT NULL THEN TRY_CAST(('0x' || substr(f.h, 41, 8))::BIGINT AS INTEGER) END AS height
    FROM files f
    LEFT JOIN readable r ON r.batch_id = f.batch_id AND r.filename = f.filename
)
SELECT width, height, count(*) AS files, count(DISTINCT batch_id) AS batches
FROM dimensions
GROUP BY width, height
