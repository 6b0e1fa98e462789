WITH sites AS (
    SELECT source,
        coalesce(list(DISTINCT ingredients) FILTER (ingredients IS NOT NULL), []) AS lists,
        coalesce(list(DISTINCT steps) FILTER (steps IS NOT NULL), []) AS methods
    FROM scraped GROUP BY source
)
SELECT a.source AS source_a, b.source AS source_b,
    len(list_intersect(a.lists, b.lists)) AS shared_lists,
    len(list_intersect(a.methods, b.methods)) AS shared_steps,
    shared_lists / greatest(len(a.lists) + len(b.lists) - shared_lists, 1) AS list_jaccard
FROM sites a JOIN sites b ON a.source < b.source
WHERE shared_lists + shared_steps > 0
