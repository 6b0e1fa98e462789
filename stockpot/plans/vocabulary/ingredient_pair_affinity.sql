WITH placed AS (
    SELECT rec_id, unnest(ingredients) AS token, generate_subscripts(ingredients, 1) AS position
    FROM recipe_catalog
), pairs AS (
    SELECT a.token AS token_a, b.token AS token_b, count(DISTINCT rec_id) AS recipes,
        count(DISTINCT rec_id) FILTER (abs(a.position - b.position) <= 5) AS window_recipes
    FROM placed a JOIN placed b USING (rec_id) WHERE a.token < b.token GROUP BY ALL
)
SELECT pairs.*,
    pairs.recipes * (SELECT count(*) FROM recipe_catalog) / (a.recipes * b.recipes) AS lift
FROM pairs JOIN holders a ON a.token = token_a JOIN holders b ON b.token = token_b
WHERE pairs.recipes >= 5
