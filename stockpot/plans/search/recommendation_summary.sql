SELECT request_id, count(rank)::INT AS hit_count,
    coalesce(list(name ORDER BY rank) FILTER (rank > 0), []) AS names,
    coalesce(list(ingredients ORDER BY rank) FILTER (rank > 0), []) AS ingredient_lists,
    coalesce(list(score ORDER BY rank) FILTER (rank > 0), []) AS scores
FROM requests LEFT JOIN hits USING (request_id)
GROUP BY request_id
