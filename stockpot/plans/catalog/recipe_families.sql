WITH RECURSIVE links AS MATERIALIZED (
    SELECT rec_id, other_id FROM recipe_scores WHERE round(score, 9) >= 0.95
), reached(rec_id, member) AS (
    SELECT rec_id, rec_id FROM recipe_catalog
    UNION
    SELECT reached.rec_id, other_id FROM reached JOIN links ON links.rec_id = member
)
SELECT rec_id, min(member) AS family_id, count(*) AS family_size FROM reached GROUP BY rec_id
