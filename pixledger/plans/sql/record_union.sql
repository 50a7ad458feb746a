-- Continues the record prelude with the final select.
SELECT batch_id, row_number, filename, label_raw, metadata_present FROM records
