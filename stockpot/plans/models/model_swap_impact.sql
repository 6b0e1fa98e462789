WITH sums AS (
    SELECT list_no, axis, sum(number) AS number
    FROM (SELECT list_no, unnest(tokens) AS token FROM token_lists)
    JOIN (
        SELECT token, generate_subscripts(vector, 1) AS axis, unnest(vector) AS number
        FROM offered_model
    ) USING (token)
    GROUP BY ALL
), vectors AS (
    SELECT tokens, vector FROM token_lists JOIN (
        SELECT list_no, list(number ORDER BY axis) AS vector
        FROM sums GROUP BY ALL HAVING bool_or(number <> 0)
    ) USING (list_no)
), new_scores AS (
    SELECT request_id, rec_id, round(list_cosine_similarity(q.vector, r.vector), 9) AS score
    FROM (FROM requests JOIN vectors USING (tokens)) q,
        (FROM recipe_catalog JOIN vectors ON ingredients = tokens) r
), before AS (
    SELECT request_id, list(rec_id ORDER BY rank) AS ids FROM hits GROUP BY ALL
), after AS (
    SELECT request_id, list(rec_id ORDER BY score DESC, rec_id)[:5] AS ids
    FROM new_scores WHERE score >= 0.6 GROUP BY request_id
)
SELECT request_id, coalesce(before.ids, []) AS old_rec_ids, coalesce(after.ids, []) AS new_rec_ids,
    len(list_intersect(old_rec_ids, new_rec_ids))::INT AS kept
FROM requests LEFT JOIN before USING (request_id) LEFT JOIN after USING (request_id)
