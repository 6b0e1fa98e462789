SELECT rec_id, source, count(rank) AS times_shown, count(*) FILTER (rank = 1) AS times_first,
    count(DISTINCT session_id) AS sessions, avg(score) AS mean_score
FROM recipe_catalog LEFT JOIN hits USING (rec_id) LEFT JOIN requests USING (request_id)
GROUP BY ALL
