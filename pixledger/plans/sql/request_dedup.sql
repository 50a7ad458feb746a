SELECT r.request_id, r.batch_id, r.profile, r.validate_only, r.force,
       coalesce(r.expected_width, 28) AS width,
       coalesce(r.expected_height, 28) AS height,
       r.deliveries,
       EXISTS (SELECT 1 FROM landing_batches b WHERE b.batch_id = r.batch_id) AS known_batch,
       CAST(floor((epoch_us(r.received_at) - epoch_us(r.requested_at)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM (
    SELECT request_id, any_value(batch_id) AS batch_id, any_value(profile) AS profile,
           any_value(validate_only) AS validate_only, any_value(force) AS force,
           any_value(expected_width) AS expected_width, any_value(expected_height) AS expected_height,
           any_value(requested_at) AS requested_at, any_value(received_at) AS received_at,
           count(*) AS deliveries
    FROM batch_requests
    GROUP BY request_id
) r
