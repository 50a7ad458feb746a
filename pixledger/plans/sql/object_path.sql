-- Continues the record prelude with the final select.
SELECT batch_id, filename,
       'objects/' || substr(sha256, 1, 2) || '/' || sha256 ||
       coalesce(nullif(lower(regexp_extract(filename, '[^/](\.[^./]+)$', 1)), ''), '.bin') AS object_path
FROM all_files
