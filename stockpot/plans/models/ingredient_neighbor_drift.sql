WITH shared AS (
    SELECT token, model.vector AS old, offered_model.vector AS new
    FROM model JOIN offered_model USING (token)
), nearest AS (
    SELECT a.token,
        min_by(b.token, (-round(list_cosine_similarity(a.old, b.old), 9), b.token), 10) AS old,
        min_by(b.token, (-round(list_cosine_similarity(a.new, b.new), 9), b.token), 10) AS new
    FROM shared a JOIN shared b ON a.token <> b.token GROUP BY a.token
)
SELECT token, coalesce(n.old, []) AS old_neighbors, coalesce(n.new, []) AS new_neighbors,
    len(list_intersect(old_neighbors, new_neighbors))::INT AS kept
FROM shared LEFT JOIN nearest n USING (token)
