-- Continues the record prelude with the final select.
SELECT batch_id, row_number, filename FROM records WHERE metadata_present AND NOT file_exists
