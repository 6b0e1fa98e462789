SELECT id, source, ingredients,
    list_sort(string_split(replace(ingredients, '''', ''), ', ')) AS tokens,
    list_filter(tokens, lambda token:
        token NOT IN (' skin off', ' bone out', ' from sustainable sources', ' minced')
    ) AS shown
FROM recipes_raw
