WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY id, name, steps, source, ingredients) AS row_no,
        (id || name || steps || source) IS NOT NULL AND ingredients IS NOT NULL AS complete
    FROM scraped
), by_list AS (
    SELECT *, min(row_no) OVER (PARTITION BY ingredients) AS kept FROM numbered
), by_steps AS (
    SELECT * EXCLUDE (kept), min(row_no) OVER (PARTITION BY steps) AS kept
    FROM by_list WHERE row_no = by_list.kept
), displaced AS (
    SELECT *, 'same_ingredients' AS reason FROM by_list WHERE row_no <> kept
    UNION ALL
    SELECT *, 'same_steps' FROM by_steps WHERE row_no <> kept
)
SELECT d.id, d.name, d.source, reason, k.id AS kept_id,
    d.kept IN (SELECT row_no FROM by_steps WHERE row_no = kept AND complete) AS kept_survives
FROM displaced d JOIN numbered k ON d.kept = k.row_no
UNION ALL
SELECT id, name, source, 'incomplete', NULL, NULL FROM by_steps WHERE row_no = kept AND NOT complete
