-- uses: ev_density, stg_registrations
SELECT
    state, state_name, population, population_year,
    total_stations, open_stations, stations_with_dc_fast, stations_per_100k,
    ev_count, year AS registration_year,
    (gap_millionths + sign(gap_millionths) * 50000) // 100000 / 10 AS evs_per_station,
    evs_per_station AS infrastructure_gap_score,
    (2000000 * ev_count + sign(ev_count) * abs(population)) // nullif(2 * population, 0) / 10
        AS ev_adoption_rate
FROM (
    SELECT
        *,
        (2000000 * ev_count + sign(ev_count) * total_stations) // (2 * total_stations)
            AS gap_millionths
    FROM ev_density
    LEFT JOIN (SELECT state, year, ev_count FROM stg_registrations WHERE year = 2024) USING (state)
)
