SELECT DISTINCT ON (state, year) state, state_name, year, ev_count
FROM (
    SELECT * REPLACE (upper(trim(state, ' ')) AS state, trim(state_name, ' ') AS state_name)
    FROM ev_registrations
    WHERE upper(trim(vehicle_type, ' ')) = 'ALL'
)
ORDER BY _ingested_at DESC NULLS FIRST, ev_count DESC NULLS LAST, state_name
