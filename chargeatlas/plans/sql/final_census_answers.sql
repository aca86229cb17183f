-- The last sound answer for each vintage, with its records as a list.
WITH tables AS (
    SELECT *, try(json_transform(json_text, '[["VARCHAR"]]')) AS cells, cells[1] AS header
    FROM census_payloads
),
answers AS (
    SELECT payload_id, year, fetched_at, [
        {
            'state': record[list_position(header, 'state')],
            'name': record[list_position(header, 'NAME')],
            'has_name': len(record) >= list_position(header, 'NAME'),
            'population': try_cast(regexp_extract(
                record[list_position(header, 'B01003_001E')], '^ *([+-]?\d+) *$', 1
            ) AS BIGINT)
        }
        FOR record IN cells[2:]
        IF record[list_position(header, 'state')] IS DISTINCT FROM '72'
    ] AS records
    FROM tables
    -- Only a table of strings and nulls is the same JSON after being read as one.
    WHERE to_json(cells)::VARCHAR = try(json(json_text))::VARCHAR
        AND list_has_all(header, ['state', 'NAME', 'B01003_001E'])
)
SELECT DISTINCT ON (year) year, fetched_at, records
FROM answers
WHERE len([1 FOR r IN records IF r.state IS NULL OR r.population IS NULL OR NOT r.has_name]) = 0
ORDER BY fetched_at DESC, payload_id DESC
