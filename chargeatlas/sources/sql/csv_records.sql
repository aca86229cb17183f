WITH files AS (
    SELECT 'stations' AS source, file_id, csv_text FROM station_files
    UNION ALL
    SELECT 'registrations', file_id, csv_text FROM registration_files
),
lines AS (
    SELECT source, file_id, unnest(records) AS record, generate_subscripts(records, 1) AS line_no
    FROM (SELECT *, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS records FROM files)
),
cells AS (
    SELECT source, file_id, line_no, list_transform(
        regexp_extract_all(record || ',', '(("[^"]*"|[^",])*),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM lines
)
SELECT source, file_id, header, cells
FROM cells
JOIN (SELECT source, file_id, cells AS header FROM cells WHERE line_no = 1) USING (source, file_id)
WHERE line_no > 1
