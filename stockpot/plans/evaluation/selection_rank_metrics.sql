WITH placed AS (
    SELECT selection_id, selected_at, min(rank) AS position
    FROM selections SEMI JOIN requests USING (request_id) LEFT JOIN hits USING (request_id, name)
    WHERE name IS NOT NULL GROUP BY ALL
)
SELECT make_timestamp(epoch_us(selected_at))::DATE AS selection_day, count(*) AS selections,
    count(position) AS found, count(*) FILTER (position = 1) AS found_first,
    avg(coalesce(1 / position, 0)) AS mean_reciprocal_rank
FROM placed GROUP BY ALL
