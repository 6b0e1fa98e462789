SELECT rec_id, len(ingredients)::INT AS token_count, known_count, vector, norm
FROM recipe_catalog JOIN recipe_vectors USING (rec_id)
