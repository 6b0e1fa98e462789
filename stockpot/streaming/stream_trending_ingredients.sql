WITH typed AS (
    SELECT floor(epoch(requested_at) / 21600) AS quarter, unnest(list_distinct(tokens)) AS token
    FROM requests WHERE epoch_us(received_at) - epoch_us(requested_at) <= 7200e6
), counted AS (
    SELECT (quarter - back) * 21600 AS start, token, count(*) AS asked
    FROM typed, range(4) windows(back) WHERE token <> '' GROUP BY ALL
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 86400) AS window_end,
    (row_number() OVER (PARTITION BY start ORDER BY asked DESC, token))::INT AS rank,
    token, asked AS requests
FROM counted
QUALIFY rank <= 10
