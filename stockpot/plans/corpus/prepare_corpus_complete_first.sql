WITH lists AS (
    SELECT * FROM scraped WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingredients ORDER BY id, name, steps, source) = 1
), survivors AS (
    SELECT * FROM lists
    QUALIFY row_number() OVER (PARTITION BY steps ORDER BY id, name, source, ingredients) = 1
)
SELECT row_number() OVER (ORDER BY id, name, steps, source, ingredients) - 1 AS rec_id,
    survivors.*, corpus.rec_id IS NULL AS rescued
FROM survivors LEFT JOIN corpus USING (id, name, ingredients, steps, source)
