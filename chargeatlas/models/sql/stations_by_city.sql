-- uses: stg_stations
SELECT
    state, city,
    count(*) AS total_stations,
    count(*) FILTER (status = 'Open') AS open_stations,
    sum(level2_ports)::BIGINT AS total_level2_ports,
    count(*) FILTER (has_dc_fast) AS stations_with_dc_fast,
    sum(dc_fast_ports)::BIGINT AS total_dc_fast_ports_partial
FROM stg_stations
GROUP BY ALL
