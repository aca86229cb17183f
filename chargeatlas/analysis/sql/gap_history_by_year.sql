-- uses: stg_stations, stg_registrations, population_vintages
WITH years AS (
    SELECT
        evs.state, evs.year, ev_count,
        (
            SELECT count(*) FROM stg_stations
            WHERE stg_stations.state = evs.state AND year(open_date) <= evs.year
        ) AS stations_opened,
        census.population, census.year AS population_year
    FROM stg_registrations AS evs
    JOIN dim_geography AS states USING (state)
    LEFT JOIN LATERAL (
        SELECT * FROM population_vintages
        WHERE state_fips = states.state_fips AND year <= evs.year
        ORDER BY year DESC
        LIMIT 1
    ) AS census ON TRUE
    WHERE evs.year IS NOT NULL
),
rates AS (
    SELECT
        *,
        sign(ev_count) * (
            ((2000000 * abs(ev_count) + stations_opened) // nullif(2 * stations_opened, 0) + 50000)
            // 100000
        ) / 10 AS evs_per_station,
        (2000000 * ev_count + sign(ev_count) * abs(population)) // nullif(2 * population, 0) / 10
            AS ev_adoption_rate
    FROM years
)
SELECT *, CASE WHEN evs_per_station IS NOT NULL THEN
    row_number() OVER (PARTITION BY year ORDER BY evs_per_station DESC, state)::INTEGER
END AS gap_rank
FROM rates
