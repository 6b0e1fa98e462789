SELECT (row_number() OVER (ORDER BY rec_id))::INT AS position, rec_id, name, ingredients,
    vector AS word_vec
FROM recipe_catalog JOIN recipe_vectors USING (rec_id)
QUALIFY position <= 20
