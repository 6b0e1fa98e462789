SELECT rec_id, id, name, ingredients, steps, source, false AS is_new FROM recipe_catalog
UNION ALL
SELECT (SELECT coalesce(max(rec_id), -1) FROM recipe_catalog) + row_number() OVER (ORDER BY rec_id),
    id, name, ingredients, steps, source, true
FROM corpus
ANTI JOIN recipe_catalog by_list USING (ingredients)
ANTI JOIN recipe_catalog by_steps USING (steps)
