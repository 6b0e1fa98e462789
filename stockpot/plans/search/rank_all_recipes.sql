SELECT rec_id, score, row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, rec_id) AS rank
FROM recipe_catalog LEFT JOIN (FROM example_scores WHERE search_name = 'roast') USING (rec_id)
