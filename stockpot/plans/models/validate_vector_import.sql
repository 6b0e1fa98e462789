WITH checked AS (
    SELECT *, CASE
        WHEN token IS NULL THEN 'no_token'
        WHEN vector IS NULL THEN 'no_vector'
        WHEN len(vector) <> 100 THEN 'wrong_length'
        WHEN len(list_filter(vector, lambda x: isfinite(x))) < 100 THEN 'not_finite'
        WHEN len(list_filter(vector, lambda x: x <> 0)) = 0 THEN 'zero_vector'
    END AS fault
    FROM candidate_vectors
)
SELECT token, count(*) AS n_rows,
    CASE count(DISTINCT vector) FILTER (fault IS NULL)
        WHEN 0 THEN 'rejected' WHEN 1 THEN 'accepted' ELSE 'conflict'
    END AS status,
    list_sort(list_distinct(list(fault))) AS faults,
    coalesce(token IN (SELECT token FROM model), false) AS in_current_model
FROM checked GROUP BY token
