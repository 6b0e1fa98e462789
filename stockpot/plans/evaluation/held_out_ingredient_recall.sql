WITH numbers AS (
    SELECT rec_id, token, axis, sum(number) OVER (PARTITION BY rec_id, axis) - number AS rest
    FROM held JOIN model_numbers USING (token)
), contexts AS (
    SELECT rec_id, token, list(rest ORDER BY axis)::DOUBLE[100] AS context
    FROM numbers GROUP BY rec_id, token HAVING bool_or(rest <> 0)
), vectors AS (
    SELECT token, vector::DOUBLE[100] AS vector FROM model
), trials AS MATERIALIZED (
    SELECT contexts.*, round(array_cosine_similarity(context, vector), 9) AS own
    FROM contexts JOIN vectors USING (token)
), better AS MATERIALIZED (
    SELECT rec_id, t.token, v.token AS rival
    FROM trials t JOIN vectors v ON round(array_cosine_similarity(context, vector), 9) > own
), positions AS (
    SELECT rec_id, token, 1 + count(rival) AS position
    FROM trials LEFT JOIN (
        FROM better b ANTI JOIN held h ON h.rec_id = b.rec_id AND h.token = b.rival
    ) USING (rec_id, token)
    GROUP BY ALL
)
SELECT token, count(*) AS trials, count(*) FILTER (position = 1) AS top_1,
    count(*) FILTER (position <= 10) AS top_10, avg(1 / position) AS mean_reciprocal_rank
FROM positions GROUP BY token
