SELECT row_number() OVER (ORDER BY id, name, steps, source, ingredients) - 1 AS rec_id,
    * EXCLUDE (copies)
FROM csv_corpus
