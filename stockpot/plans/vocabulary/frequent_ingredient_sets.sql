WITH RECURSIVE total AS (
    SELECT count(*) AS catalog_rows FROM recipe_catalog
), contained(rec_id, tokens) AS (
    SELECT rec_id, []::VARCHAR[] FROM recipe_catalog
    UNION ALL
    SELECT rec_id, list_append(tokens, token)
    FROM contained JOIN held USING (rec_id)
    WHERE token > coalesce(tokens[-1], '')
    QUALIFY count(*) OVER (PARTITION BY tokens, token) >= greatest(10, (FROM total) / 500)
)
SELECT tokens, len(tokens)::INT AS set_size, count(*) AS recipes, count(*) / (FROM total) AS support
FROM contained WHERE len(tokens) > 0 GROUP BY tokens
