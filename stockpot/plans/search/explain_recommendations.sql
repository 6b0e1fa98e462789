WITH typed AS (
    SELECT request_id, token, count(*) AS repeats
    FROM (SELECT request_id, unnest(tokens) AS token FROM requests) GROUP BY ALL
)
SELECT request_id, rank, rec_id, score,
    list_sort(list_intersect(tokens, ingredients)) AS used,
    list_sort(list_distinct(list_filter(ingredients, lambda t: NOT list_contains(tokens, t))))
        AS to_buy,
    list_sort(list_distinct(list_filter(tokens, lambda t: NOT list_contains(ingredients, t))))
        AS unused,
    token AS strongest_keyword
FROM hits JOIN requests USING (request_id) JOIN recipe_vectors r USING (rec_id)
JOIN typed USING (request_id) JOIN model m USING (token)
QUALIFY row_number() OVER (
    PARTITION BY request_id, rank
        ORDER BY repeats * list_dot_product(m.vector, r.vector) DESC, token
) = 1
