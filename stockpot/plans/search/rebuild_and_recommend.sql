WITH scored AS (
    SELECT rec_id, list_cosine_similarity(s.vector, v.vector) AS score, name, ingredients, steps
    FROM corpus JOIN scraped_lists USING (ingredients) JOIN scraped_vectors v USING (list_no)
    JOIN example_searches s ON search_name = 'roast'
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, rec_id))::INT AS rank, *
FROM scored WHERE round(score, 9) >= 0.6
QUALIFY rank <= 5
