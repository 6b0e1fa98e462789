-- Steps that many specifications share. DuckDB evaluates only those that a statement uses.
WITH scraped AS (
    SELECT id, name, list_sort(string_split(replace(ingredients, '''', ''), ', ')) AS ingredients,
        steps, source
    FROM recipes_raw
), unique_lists AS (
    SELECT * FROM scraped
    QUALIFY row_number() OVER (PARTITION BY ingredients ORDER BY id, name, steps, source) = 1
), unique_steps AS (
    SELECT * FROM unique_lists
    QUALIFY row_number() OVER (PARTITION BY steps ORDER BY id, name, source, ingredients) = 1
), corpus AS (
    SELECT row_number() OVER (ORDER BY id, name, steps, source, ingredients) - 1 AS rec_id, *
    FROM unique_steps WHERE COLUMNS(*) IS NOT NULL
), csv_bodies AS (
    SELECT file_name, regexp_replace(csv_text, '\r\n?', chr(10), 'g')[34:] AS body
    FROM recipe_files WHERE regexp_matches(csv_text, '^id,name,ingredients,steps,source([\r\n]|$)')
), csv_lines AS (
    SELECT file_name, fields[1] AS id, fields[2] AS name, fields[3] AS ingredients,
        fields[4] AS steps, fields[5] AS source, len(fields) = 5 AS well_formed
    FROM (
        SELECT file_name, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: nullif(if(starts_with(field, '"'),
                replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        ) AS fields
        FROM (SELECT file_name, unnest(string_split(body, chr(10))) AS line FROM csv_bodies)
        WHERE regexp_matches(line, '\S')
    )
), csv_corpus AS (
    SELECT * FROM (
        SELECT * FROM (
            SELECT *, count(*) OVER (PARTITION BY ingredients) AS copies
            FROM (
                SELECT id, name,
                    list_sort(string_split(replace(ingredients, '''', ''), ', ')) AS ingredients,
                    steps, source
                FROM csv_lines
            )
            QUALIFY row_number() OVER (PARTITION BY ingredients
                ORDER BY id, name, steps, source) = 1
        )
        QUALIFY row_number() OVER (PARTITION BY steps ORDER BY id, name, source, ingredients) = 1
    ) WHERE COLUMNS(*) IS NOT NULL
), requests AS (
    SELECT DISTINCT *,
        coalesce(list_sort(string_split(replace(keywords, '''', ''), ', ')), []) AS tokens
    FROM keyword_requests
), selections AS (
    SELECT DISTINCT * FROM recipe_selections
), valid_edits AS (
    SELECT DISTINCT *, list_sort(string_split(replace(ingredients, '''', ''), ', ')) AS tokens
    FROM recipe_edits
    WHERE edit_kind = 'delete' OR (id || name || ingredients || steps || source) IS NOT NULL
), winning_edits AS (
    SELECT * FROM valid_edits
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY edited_at DESC, edit_id DESC) = 1
), edited_catalog AS (
    SELECT rec_id, id, name, ingredients, steps, source, NULL::BIGINT AS last_edit_id
    FROM recipe_catalog ANTI JOIN winning_edits USING (rec_id)
    UNION ALL
    SELECT rec_id, id, name, tokens, steps, source, edit_id
    FROM winning_edits WHERE edit_kind = 'upsert'
), held AS (
    SELECT DISTINCT rec_id, unnest(ingredients) AS token FROM recipe_catalog
), holders AS (
    SELECT token, count(*) AS recipes FROM held GROUP BY token
), model AS (
    SELECT token, vector::DOUBLE[] AS vector FROM token_vectors
), model_numbers AS (
    SELECT token, generate_subscripts(vector, 1) AS axis, unnest(vector) AS number FROM model
), offered_model AS (
    SELECT token, any_value(vector)::DOUBLE[] AS vector
    FROM candidate_vectors
    WHERE token IS NOT NULL AND len(vector) = 100
        AND len(list_filter(vector, lambda x: isfinite(x))) = 100
        AND len(list_filter(vector, lambda x: x <> 0)) > 0
    GROUP BY token HAVING count(DISTINCT vector) = 1
), token_lists AS (
    SELECT row_number() OVER (ORDER BY tokens) AS list_no, tokens
    FROM (
        SELECT ingredients AS tokens FROM recipe_catalog
        UNION SELECT tokens FROM requests
        UNION SELECT tokens FROM valid_edits
    )
), list_vectors AS (
    SELECT tokens, coalesce(known, 0)::INT AS known_count,
        coalesce(list_transform(total, lambda x: x / len(tokens)), repeat([0::DOUBLE], 100))
            AS vector,
        sqrt(list_dot_product(vector, vector)) AS norm
    FROM token_lists LEFT JOIN (
        SELECT list_no, any_value(known) AS known, list(number ORDER BY axis) AS total
        FROM (
            SELECT list_no, axis, count(*) AS known, sum(number) AS number
            FROM (SELECT list_no, unnest(tokens) AS token FROM token_lists)
            JOIN model_numbers USING (token) GROUP BY ALL
        ) GROUP BY ALL
    ) USING (list_no)
), recipe_vectors AS (
    SELECT rec_id, known_count, vector, norm
    FROM recipe_catalog JOIN list_vectors ON ingredients = tokens
), request_vectors AS (
    SELECT request_id, known_count, vector, norm FROM requests JOIN list_vectors USING (tokens)
), scraped_lists AS (
    SELECT row_number() OVER (ORDER BY ingredients) AS list_no, ingredients, count(*) AS copies
    FROM scraped GROUP BY ingredients
), scraped_vectors AS (
    SELECT list_no, list(number ORDER BY axis) AS vector
    FROM (
        SELECT list_no, axis, sum(number) AS number
        FROM (SELECT list_no, unnest(ingredients) AS token FROM scraped_lists)
        JOIN model_numbers USING (token) GROUP BY ALL
    ) GROUP BY ALL HAVING bool_or(number <> 0)
), example_searches AS (
    SELECT search_name, list(number ORDER BY axis) AS vector
    FROM (
        SELECT search_name, axis, sum(number) AS number
        FROM (VALUES
            ('roast', 'veal roast, bacon, carrots, parsley, thyme, onion, butter, pepper'),
            ('cake', 'flour, eggs, caster sugar, vanilla')
        ) typed(search_name, keywords)
        JOIN model_numbers ON list_contains(string_split(keywords, ', '), token) GROUP BY ALL
    ) GROUP BY ALL HAVING bool_or(number <> 0)
), example_scores AS (
    SELECT search_name, rec_id, list_cosine_similarity(s.vector, r.vector) AS score
    FROM example_searches s JOIN recipe_vectors r ON r.norm > 0
), scores AS (
    SELECT request_id, rec_id, list_cosine_similarity(q.vector, r.vector) AS score
    FROM request_vectors q JOIN recipe_vectors r ON q.norm > 0 AND r.norm > 0
), matches AS (
    SELECT request_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, rec_id))::INT
            AS rank,
        rec_id, score
    FROM scores WHERE round(score, 9) >= 0.6
), hits AS (
    SELECT matches.*, name, ingredients, steps
    FROM matches JOIN recipe_catalog USING (rec_id) WHERE rank <= 5
), recipe_scores AS (
    SELECT a.rec_id, b.rec_id AS other_id, list_cosine_similarity(a.vector, b.vector) AS score
    FROM recipe_vectors a JOIN recipe_vectors b ON a.rec_id <> b.rec_id
    WHERE a.norm > 0 AND b.norm > 0
)
