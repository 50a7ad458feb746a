-- Continues the record prelude with the final select.
SELECT batch_id, row_number, label FROM labelled
