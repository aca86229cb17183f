-- uses: csv_records, read_station_csv
WITH layouts AS (
    SELECT
        file_id,
        [
            'ID', 'Station Name', 'City', 'State', 'ZIP', 'Latitude', 'Longitude',
            'EV Level1 EVSE Num', 'EV Level2 EVSE Num', 'EV DC Fast Count', 'EV Connector Types',
            'Status Code', 'Open Date', 'Updated At'
        ] AS expected,
        [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(first_line || ',', '(("[^"]*"|[^",])*),', 1)
            IF first_line <> ''
        ] AS header
    FROM (
        SELECT file_id, regexp_extract(csv_text, '("[^"]*"|[^"\r\n])+') AS first_line
        FROM station_files
    )
),
lengths AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (len(cells) < len(header)) AS shorter
    FROM csv_records
    WHERE source = 'stations'
    GROUP BY file_id
),
contents AS (
    SELECT file_id, count(*) AS filled, count(*) FILTER (value = '') AS blank
    FROM (UNPIVOT read_station_csv ON COLUMNS(* EXCLUDE (file_id)) INTO NAME field VALUE value)
    GROUP BY file_id
)
SELECT
    file_id,
    coalesce(records, 0) AS record_count,
    coalesce(shorter, 0) AS short_records,
    coalesce(array_to_string([h FOR h IN expected IF h NOT IN header], ','), '') AS missing_headers,
    coalesce(array_to_string([h FOR h IN header IF h NOT IN expected], ','), '') AS ignored_headers,
    record_count * len(expected) - coalesce(filled, 0) AS null_values,
    coalesce(blank, 0) AS empty_values
FROM layouts
LEFT JOIN lengths USING (file_id)
LEFT JOIN contents USING (file_id)
