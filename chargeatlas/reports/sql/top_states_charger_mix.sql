-- uses: stations_by_state
SELECT
    row_number() OVER (ORDER BY total_stations DESC, state)::INTEGER AS rank,
    state, total_stations,
    stations_with_dc_fast AS dc_fast_stations,
    total_stations - stations_with_dc_fast AS l2_only_stations,
    total_level2_ports AS level2_ports,
    total_dc_fast_ports_partial AS dc_fast_ports,
    level2_ports + dc_fast_ports AS total_ports
FROM stations_by_state
QUALIFY rank <= 10
