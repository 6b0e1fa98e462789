WITH typed AS (
    SELECT token, count(*) AS asked, min(requested_at) AS first_requested_at,
        max(requested_at) AS last_requested_at
    FROM (SELECT requested_at, unnest(list_distinct(tokens)) AS token FROM requests) GROUP BY ALL
)
SELECT token, coalesce(recipes, 0) AS recipes, coalesce(asked, 0) AS requests,
    first_requested_at, last_requested_at
FROM holders FULL JOIN typed USING (token)
WHERE token NOT IN (SELECT token FROM model)
