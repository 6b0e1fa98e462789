WITH sums AS (
    SELECT session_id, axis, sum(number) AS number
    FROM (SELECT session_id, unnest(tokens) AS token FROM requests) JOIN model_numbers USING (token)
    WHERE session_id IS NOT NULL GROUP BY ALL
), sessions AS (
    SELECT session_id, list(number ORDER BY axis) AS vector
    FROM sums GROUP BY ALL HAVING bool_or(number <> 0)
), opened AS (
    SELECT session_id, name FROM selections JOIN requests USING (request_id)
), scored AS (
    SELECT session_id, rec_id, list_cosine_similarity(s.vector, r.vector) AS score
    FROM sessions s JOIN recipe_vectors r ON r.norm > 0
)
SELECT session_id,
    (row_number() OVER (PARTITION BY session_id ORDER BY round(score, 9) DESC, rec_id))::INT
        AS rank,
    rec_id, score, name
FROM scored JOIN recipe_catalog USING (rec_id) ANTI JOIN opened USING (session_id, name)
WHERE round(score, 9) >= 0.6
QUALIFY rank <= 5
