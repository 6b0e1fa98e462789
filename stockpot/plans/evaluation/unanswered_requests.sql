WITH best AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, rec_id) = 1
)
SELECT request_id, keywords,
    CASE
        WHEN keywords IS NULL THEN 'no_keywords'
        WHEN known_count = 0 THEN 'no_known_token'
        ELSE 'below_threshold'
    END AS reason,
    rec_id AS best_rec_id, score AS best_score
FROM requests JOIN request_vectors USING (request_id) LEFT JOIN best USING (request_id)
ANTI JOIN matches USING (request_id)
