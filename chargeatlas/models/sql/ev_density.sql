-- uses: stations_by_state, stg_population
-- (2000000 * a + sign(a) * abs(b)) // (2 * b) is a / b in millionths, halves away from zero.
SELECT
    state, census.state_name, population, year AS population_year,
    total_stations, open_stations, stations_with_dc_fast, total_level2_ports,
    (2000000 * total_stations + abs(population)) // nullif(2 * population, 0) / 10
        AS stations_per_100k,
    (2000000 * open_stations + abs(population)) // nullif(2 * population, 0) / 10
        AS open_stations_per_100k,
    (2000000 * total_level2_ports + sign(total_level2_ports) * abs(population))
        // nullif(2 * population, 0) / 10 AS level2_ports_per_100k
FROM stations_by_state
LEFT JOIN dim_geography USING (state)
LEFT JOIN stg_population AS census USING (state_fips)
