SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, hits.* EXCLUDE (steps)
FROM hits JOIN requests USING (request_id)
