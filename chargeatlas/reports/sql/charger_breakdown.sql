-- uses: stations_by_state
SELECT
    state, 'DC Fast' AS charger_type, stations_with_dc_fast AS stations,
    stations / total_stations AS share
FROM stations_by_state
UNION ALL
SELECT
    state, 'L2 Only', total_stations - stations_with_dc_fast AS stations, stations / total_stations
FROM stations_by_state
