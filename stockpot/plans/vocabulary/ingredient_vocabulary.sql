SELECT token, count(*) AS occurrences, count(DISTINCT rec_id) AS recipes,
    count(DISTINCT source) AS sources, token IN (SELECT token FROM model) AS in_model,
    row_number() OVER (ORDER BY count(*) DESC, token) AS rank
FROM (SELECT rec_id, source, unnest(ingredients) AS token FROM recipe_catalog)
GROUP BY token
