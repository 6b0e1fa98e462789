WITH pieces AS (
    SELECT request_id, unnest(string_split(translate(
        keywords, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ''‘’', 'abcdefghijklmnopqrstuvwxyz'
    ), ',')) AS piece
    FROM requests
), sums AS (
    SELECT request_id, axis, sum(number) AS number
    FROM pieces JOIN model_numbers
        ON token = trim(regexp_replace(piece, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')
    WHERE token <> '' GROUP BY ALL
), typed AS (
    SELECT request_id, list(number ORDER BY axis) AS vector
    FROM sums GROUP BY ALL HAVING bool_or(number <> 0)
), scored AS (
    SELECT request_id, rec_id, list_cosine_similarity(q.vector, r.vector) AS score
    FROM typed q JOIN recipe_vectors r ON r.norm > 0
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, rec_id))::INT
        AS rank,
    rec_id, score, name
FROM scored JOIN recipe_catalog USING (rec_id)
WHERE round(score, 9) >= 0.6
QUALIFY rank <= 5
