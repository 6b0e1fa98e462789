WITH new_scores AS (
    SELECT request_id, rec_id, round(list_cosine_similarity(q.vector, v.vector), 9) AS score
    FROM edited_catalog JOIN list_vectors v ON ingredients = tokens
    JOIN request_vectors q ON q.norm > 0 AND v.norm > 0
), before AS (
    SELECT request_id, list(rec_id ORDER BY rank) AS ids FROM hits GROUP BY ALL
), after AS (
    SELECT request_id, list(rec_id ORDER BY score DESC, rec_id)[:5] AS ids
    FROM new_scores WHERE score >= 0.6 GROUP BY request_id
)
SELECT request_id, coalesce(before.ids, []) AS old_rec_ids, coalesce(after.ids, []) AS new_rec_ids
FROM before FULL JOIN after USING (request_id)
WHERE old_rec_ids <> new_rec_ids
