SELECT selection_id, request_id, rec_id, name, score,
    list_filter(ingredients, lambda token:
        token NOT IN (' skin off', ' bone out', ' from sustainable sources', ' minced')
    ) AS ingredients,
    steps
FROM selections JOIN hits USING (request_id, name)
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY rank) = 1
