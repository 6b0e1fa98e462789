WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector, len(embedding) AS length FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_cosine_similarity(a.vector, b.vector) AS score
    FROM usable a JOIN usable b ON a.length = b.length AND a.vec_id <> b.vec_id
)
SELECT vec_id,
    (row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, neighbor_id))::INT
        AS rank,
    neighbor_id, score
FROM scored WHERE round(score, 9) >= 0.3
QUALIFY rank <= 5
