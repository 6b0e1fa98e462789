WITH scored AS (
    SELECT request_id, token, list_cosine_similarity(q.vector, m.vector) AS score
    FROM requests JOIN list_vectors q USING (tokens)
    JOIN model m ON token <> '' AND NOT list_contains(tokens, token)
    WHERE norm > 0
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, token))::INT AS rank,
    token, score
FROM scored
QUALIFY rank <= 5
