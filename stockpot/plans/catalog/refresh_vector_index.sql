SELECT rec_id,
    CASE WHEN edit_kind = 'delete' THEN 'removed' WHEN c.id IS NULL THEN 'added' ELSE 'changed' END
        AS change,
    vector, norm
FROM winning_edits e
LEFT JOIN recipe_catalog c USING (rec_id)
LEFT JOIN list_vectors v ON v.tokens = e.tokens AND edit_kind = 'upsert'
WHERE if(edit_kind = 'delete', c.id IS NOT NULL, e.tokens IS DISTINCT FROM c.ingredients)
