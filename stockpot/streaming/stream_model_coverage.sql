SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
    sum(len(r.tokens))::BIGINT AS tokens,
    sum(len(r.tokens) - known_count)::BIGINT AS unknown_tokens,
    unknown_tokens / nullif(sum(len(r.tokens)), 0) AS unknown_share,
    count(*) FILTER (known_count = 0) AS blind_requests
FROM requests r JOIN request_vectors USING (request_id)
GROUP BY hour_start
