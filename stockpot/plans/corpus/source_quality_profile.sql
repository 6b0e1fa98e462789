WITH tokenized AS (
    SELECT *, string_split(replace(ingredients, '''', ''), ', ') AS tokens FROM recipes_raw
), reused AS (
    SELECT source, id FROM (SELECT DISTINCT * FROM recipes_raw) GROUP BY ALL HAVING count(id) > 1
)
SELECT source, count(*) AS n_rows,
    count(*) FILTER ((id || name || ingredients || steps || source) IS NULL) AS incomplete_rows,
    (SELECT count(*) FROM reused r WHERE r.source IS NOT DISTINCT FROM t.source) AS reused_ids,
    count(*) FILTER (starts_with(ingredients, '[')) AS bracketed_lists,
    count(*) FILTER (len(tokens) = 1 AND contains(tokens[1], ',')) AS unsplit_lists,
    count(*) FILTER (list_contains(tokens, '')) AS empty_token_lists,
    count(*) FILTER (regexp_matches(steps, '[\r\n]')) AS multiline_steps,
    avg(len(tokens)) AS mean_tokens, max(len(tokens))::INT AS max_tokens
FROM tokenized t GROUP BY source
