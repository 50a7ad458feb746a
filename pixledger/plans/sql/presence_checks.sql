-- Continues the record prelude with the final select.
SELECT batch_id, row_number, metadata_present, filename <> '' AS filename_present, file_exists
FROM records
