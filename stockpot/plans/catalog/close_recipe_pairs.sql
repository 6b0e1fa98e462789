SELECT a.rec_id AS rec_id_a, b.rec_id AS rec_id_b, score,
    a.ingredients = b.ingredients AS same_list,
    len(list_intersect(a.ingredients, b.ingredients))::INT AS shared_tokens
FROM recipe_scores s
JOIN recipe_catalog a ON a.rec_id = s.rec_id
JOIN recipe_catalog b ON b.rec_id = s.other_id
WHERE s.rec_id < s.other_id AND round(score, 9) >= 0.95
