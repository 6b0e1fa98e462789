SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, rec_id))::INT AS rank,
    rec_id, score, name, ingredients, steps
FROM example_scores JOIN recipe_catalog USING (rec_id)
WHERE search_name = 'roast' AND round(score, 9) >= 0.6
QUALIFY rank <= 5
