WITH numbers AS (
    SELECT rec_id, token, number, sum(number) OVER (PARTITION BY rec_id, axis) - number AS rest
    FROM held JOIN model_numbers USING (token)
), fits AS (
    SELECT rec_id, token,
        coalesce(sum(number * rest) / nullif(sqrt(sum(number ^ 2) * sum(rest ^ 2)), 0), 0) AS fit
    FROM numbers GROUP BY ALL
)
SELECT rec_id, (count(*) OVER (PARTITION BY rec_id))::INT AS known_tokens, token, fit
FROM fits
QUALIFY known_tokens >= 3
    AND row_number() OVER (PARTITION BY rec_id ORDER BY round(fit, 9), token) = 1
