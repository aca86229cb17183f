-- uses: stg_stations
SELECT
    MAP {0: 'city', 1: 'state', 3: 'region', 7: 'nation'}[grouping(region, state, city)] AS grain,
    region, state, city,
    count(*) AS total_stations,
    count(*) FILTER (has_dc_fast) AS stations_with_dc_fast,
    sum(level2_ports)::BIGINT AS total_level2_ports,
    100 * avg(has_dc_fast::INTEGER) AS dc_fast_pct,
    avg(level2_ports) AS l2_per_station
FROM stg_stations
LEFT JOIN dim_geography USING (state)
GROUP BY ROLLUP (region, state, city)
HAVING count(*) > 0
