-- Continues the record prelude with the final select.
SELECT batch_id, filename, row_number FROM orphans
