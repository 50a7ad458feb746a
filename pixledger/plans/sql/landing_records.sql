-- Incoming records of usable landing batches, stated plainly in DuckDB SQL:
-- usable batches, stripped and numbered manifest lines, regular files with their hash and size,
-- orphan files numbered after the manifest lines, and their union.
WITH RECURSIVE usable AS (
    SELECT batch_id, landing_root, landed_at
    FROM landing_batches
    WHERE has_manifest AND has_images_dir
      AND regexp_full_match(
            regexp_replace(coalesce(manifest_header, ''), '\r$', ''),
            '(filename|"filename"),(label|"label")')
),
lines AS (
    SELECT DISTINCT
        m.batch_id,
        m.line_no,
        regexp_replace(coalesce(m.filename, ''),
            '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
            '', 'g') AS filename,
        regexp_replace(coalesce(m.label, ''),
            '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
            '', 'g') AS label_raw
    FROM manifest_rows m
    JOIN usable u USING (batch_id)
    WHERE m.n_fields >= 1
),
manifest AS (
    SELECT batch_id,
           CAST(row_number() OVER (PARTITION BY batch_id ORDER BY line_no) AS BIGINT) AS row_number,
           filename,
           label_raw
    FROM lines
),
all_files AS (
    SELECT DISTINCT
        batch_id,
        filename,
        sha256(content) AS sha256,
        CAST(octet_length(content) AS BIGINT) AS size_bytes,
        modified_at
    FROM landed_files
    WHERE entry_type = 'file'
),
files AS (
    SELECT f.*, u.landing_root
    FROM all_files f
    JOIN usable u USING (batch_id)
),
manifest_counts AS (
    SELECT batch_id, count(*) AS n FROM manifest GROUP BY batch_id
),
orphans AS (
    SELECT f.batch_id,
           CAST(coalesce(c.n, 0) + row_number() OVER (PARTITION BY f.batch_id ORDER BY f.filename) AS BIGINT) AS row_number,
           f.filename
    FROM files f
    LEFT JOIN manifest_counts c USING (batch_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM manifest m WHERE m.batch_id = f.batch_id AND m.filename = f.filename
    )
),
records AS (
    SELECT m.batch_id, m.row_number, m.filename, m.label_raw,
           TRUE AS metadata_present,
           f.filename IS NOT NULL AS file_exists,
           f.sha256, f.size_bytes
    FROM manifest m
    LEFT JOIN files f ON f.batch_id = m.batch_id AND f.filename = m.filename
    UNION ALL
    SELECT o.batch_id, o.row_number, o.filename, NULL::VARCHAR AS label_raw,
           FALSE AS metadata_present,
           TRUE AS file_exists,
           f.sha256, f.size_bytes
    FROM orphans o
    JOIN files f USING (batch_id, filename)
),
labelled AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(coalesce(label_raw, ''), '[+-]?[0-9]+')
                THEN TRY_CAST(label_raw AS BIGINT) END AS label,
           substr(sha256(batch_id || ':' || CAST(row_number AS VARCHAR) || ':' || filename), 1, 24) AS compact_id,
           substr(sha256(batch_id || ':' || filename || ':' || CAST(row_number AS VARCHAR)), 1, 24) AS image_id,
           CASE WHEN file_exists THEN
                'objects/' || substr(sha256, 1, 2) || '/' || sha256 ||
                coalesce(nullif(lower(regexp_extract(filename, '[^/](\.[^./]+)$', 1)), ''), '.bin')
           END AS object_path
    FROM records r
)
