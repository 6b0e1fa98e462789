WITH paused AS (
    SELECT *, epoch_us(requested_at) - epoch_us(lag(requested_at) OVER in_session) > 1800e6
        AS starts
    FROM requests WHERE session_id IS NOT NULL
    WINDOW in_session AS (PARTITION BY session_id ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY session_id ORDER BY requested_at) AS visit
    FROM paused
)
SELECT session_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
    count(*) AS requests, count(DISTINCT keywords) AS distinct_searches,
    first(keywords ORDER BY requested_at, request_id) AS first_keywords,
    last(keywords ORDER BY requested_at, request_id) AS last_keywords
FROM numbered GROUP BY session_id, visit
