SELECT
    station_id,
    _ingested_at,
    to_json(tokens)::VARCHAR AS connectors_json,
    len(tokens)::INTEGER AS connector_count,
    coalesce(array_to_string(tokens, ' '), '') AS connectors,
    list_has_any(tokens, ['CCS', 'CHADEMO', 'TESLA', 'J3400']) AS has_dc_fast
FROM (SELECT *, coalesce(ev_connector_types, []) AS tokens FROM ev_stations)
