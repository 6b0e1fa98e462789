SELECT stage_no, stage, n_rows,
    coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped, n_cols
FROM (VALUES
    (1, 'parsed', (SELECT count(*) FROM scraped), 5),
    (2, 'unique_ingredients', (SELECT count(*) FROM unique_lists), 5),
    (3, 'unique_steps', (SELECT count(*) FROM unique_steps), 5),
    (4, 'complete', (SELECT count(*) FROM corpus), 5),
    (5, 'indexed', (SELECT count(*) FROM corpus), 6)
) stages(stage_no, stage, n_rows, n_cols)
