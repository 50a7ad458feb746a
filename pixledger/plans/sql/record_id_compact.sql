-- Continues the record prelude with the final select.
SELECT batch_id, row_number, compact_id AS image_id FROM labelled
