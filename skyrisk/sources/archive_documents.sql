-- Every record of the enriched archives that are JSON arrays of objects; one null row if empty.
SELECT file_name, place - 1 AS pos, CAST(element AS VARCHAR) AS doc
FROM (
    SELECT file_name, json_extract(text, '$[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS text FROM archive_files)
    WHERE starts_with(file_name, 'enriched_flights_') AND ends_with(file_name, '.json')
        AND json_type(text) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(text, '$[*]'))
)
LEFT JOIN LATERAL (
    SELECT unnest(elements) AS element, generate_subscripts(elements, 1) AS place
) ON true
