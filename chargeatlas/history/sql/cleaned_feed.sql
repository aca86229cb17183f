-- uses: typed_feed
SELECT
    snapshot_at, record_id, station_id, station_name, upper(trim(city, ' ')) AS city, state, zip,
    latitude, longitude,
    ifnull(ev_level1_evse_num, 0) AS level1_ports,
    ifnull(ev_level2_evse_num, 0) AS level2_ports,
    ifnull(ev_dc_fast_num, 0) AS dc_fast_ports,
    list_has_any(ev_connector_types, ['CCS', 'CHADEMO', 'TESLA', 'J3400']) AS has_dc_fast,
    ifnull(MAP {'E': 'Open', 'P': 'Planned', 'T': 'Temp Unavailable'}[status_code], 'Unknown')
        AS status,
    open_date, updated_at
FROM typed_feed
WHERE station_id IS NOT NULL
