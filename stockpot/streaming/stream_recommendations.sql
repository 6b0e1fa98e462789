SELECT request_id, requested_at, rank, rec_id, score, name
FROM matches JOIN requests USING (request_id) JOIN recipe_catalog USING (rec_id)
WHERE rank <= coalesce(max_results, 5)
