WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS occurrences
    FROM (SELECT rec_id, unnest(ingredients) AS token FROM recipe_catalog)
)
SELECT min_count,
    count(DISTINCT token) FILTER (occurrences >= min_count) AS vocabulary,
    avg((occurrences >= min_count)::INT) AS kept_share,
    count(DISTINCT rec_id) - count(DISTINCT rec_id) FILTER (occurrences < min_count)
        AS intact_recipes,
    count(DISTINCT rec_id) - count(DISTINCT rec_id) FILTER (occurrences >= min_count)
        AS lost_recipes
FROM (VALUES (1), (2), (5), (10), (50), (100)) settings(min_count) LEFT JOIN counted ON true
GROUP BY min_count
