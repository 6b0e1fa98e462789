SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY m.rank))::INT AS rank,
    rec_id, score, name
FROM matches m JOIN requests USING (request_id) JOIN recipe_catalog USING (rec_id)
WHERE list_has_all(ingredients, list_filter(tokens, lambda token: token <> ''))
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY m.rank) <= 5
