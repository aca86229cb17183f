-- uses: csv_records
WITH records AS (
    SELECT
        file_id,
        cells[list_position(header, 'state')] AS state,
        cells[list_position(header, 'state_name')] AS state_name,
        try_cast(regexp_extract(cells[list_position(header, 'year')], '^[+-]?\d+$') AS INTEGER)
            AS year,
        try_cast(regexp_extract(cells[list_position(header, 'ev_count')], '^[+-]?\d+$') AS BIGINT)
            AS ev_count,
        cells[list_position(header, 'vehicle_type')] AS vehicle_type,
        received_at AS _ingested_at
    FROM (
        SELECT * REPLACE ([
            regexp_replace(cell, '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g')
            FOR cell IN cells
        ] AS cells)
        FROM csv_records
        WHERE source = 'registrations'
    )
    JOIN registration_files USING (file_id)
)
SELECT * EXCLUDE (file_id)
FROM records
WHERE file_id NOT IN (
    SELECT file_id
    FROM records
    WHERE (state || state_name || year || ev_count || vehicle_type) IS NULL
)
QUALIFY rank() OVER (PARTITION BY year ORDER BY _ingested_at DESC, file_id DESC) = 1
