SELECT file_name, fields[1] AS id, fields[2] AS name, fields[3] AS ingredients, fields[4] AS steps,
    fields[5] AS source
FROM (
    SELECT file_name, list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(starts_with(field, '"'),
            replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM (
        SELECT file_name, unnest(regexp_extract_all(body,
            '(?:"(?:[^"]|"")*")?[^,\n]*(?:,(?:"(?:[^"]|"")*")?[^,\n]*)*')) AS record
        FROM csv_bodies
    )
)
WHERE len(fields) = 5
