WITH scored AS (
    SELECT a.token, b.token AS neighbor, list_cosine_similarity(a.vector, b.vector) AS score
    FROM model a JOIN model b ON a.token <> b.token
), nearest AS (
    SELECT token,
        (row_number() OVER (PARTITION BY token ORDER BY round(score, 9) DESC, neighbor))::INT
            AS rank,
        neighbor, score
    FROM scored QUALIFY rank <= 5
), together AS (
    SELECT a.token, b.token AS neighbor, count(*) AS recipes
    FROM held a JOIN held b USING (rec_id) GROUP BY ALL
)
SELECT nearest.*, coalesce(recipes, 0) AS shared_recipes
FROM nearest LEFT JOIN together USING (token, neighbor)
