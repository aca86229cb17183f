-- uses: stations_after_load
SELECT * REPLACE (array_to_string(ev_connector_types, ' ') AS ev_connector_types)
FROM stations_after_load
