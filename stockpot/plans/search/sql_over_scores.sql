SELECT search_name, source, count(*) AS recipes, avg(score) AS mean_score, max(score) AS best_score
FROM example_scores JOIN recipe_catalog USING (rec_id)
WHERE round(score, 9) >= 0.6
GROUP BY ALL
