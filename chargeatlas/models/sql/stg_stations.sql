SELECT * EXCLUDE (_ingested_at)
FROM (
    SELECT
        station_id, station_name, upper(trim(city, ' ')) AS city, state, zip, latitude, longitude,
        ifnull(ev_level1_evse_num, 0) AS level1_ports,
        ifnull(ev_level2_evse_num, 0) AS level2_ports,
        ifnull(ev_dc_fast_num, 0) AS dc_fast_ports,
        list_has_any(ev_connector_types, ['CCS', 'CHADEMO', 'TESLA', 'J3400']) IS TRUE
            AS has_dc_fast,
        ifnull(MAP {'E': 'Open', 'P': 'Planned', 'T': 'Temp Unavailable'}[status_code], 'Unknown')
            AS status,
        open_date, updated_at, _ingested_at
    FROM ev_stations
)
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY _ingested_at DESC NULLS FIRST, updated_at DESC NULLS LAST, state, city, status,
        has_dc_fast, level2_ports, dc_fast_ports, open_date, latitude, longitude, zip,
        level1_ports, station_name
) = 1
