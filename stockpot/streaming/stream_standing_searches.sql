WITH standing AS (
    SELECT session_id, request_id FROM requests
    WHERE session_id IS NOT NULL AND keywords IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id
        ORDER BY requested_at DESC, request_id DESC) = 1
), versions AS (
    SELECT edit_id, rec_id, vector FROM valid_edits JOIN list_vectors USING (tokens)
    WHERE edit_kind = 'upsert' AND norm > 0
), scored AS (
    SELECT session_id, edit_id, rec_id, list_cosine_similarity(q.vector, v.vector) AS score
    FROM standing JOIN request_vectors q USING (request_id) JOIN versions v ON q.norm > 0
)
SELECT session_id,
    (row_number() OVER (PARTITION BY session_id ORDER BY round(score, 9) DESC, edit_id))::INT
        AS rank,
    edit_id, rec_id, score
FROM scored WHERE round(score, 9) >= 0.6
QUALIFY rank <= 5
