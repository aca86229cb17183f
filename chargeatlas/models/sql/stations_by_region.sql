-- uses: adoption_vs_infrastructure
WITH sums AS (
    SELECT
        region, count(*) AS state_count, sum(total_stations) AS stations,
        sum(stations_with_dc_fast) AS fast, sum(population) AS people, sum(ev_count) AS evs,
        sum(area_sq_miles) AS area
    FROM adoption_vs_infrastructure
    JOIN dim_geography USING (state)
    GROUP BY region
    HAVING region IS NOT NULL
)
SELECT
    region, state_count,
    stations::BIGINT AS total_stations,
    fast::BIGINT AS stations_with_dc_fast,
    ((2000000 * fast + stations) // (2 * stations) + 500) // 1000 / 10 AS dc_fast_pct,
    people::BIGINT AS total_population,
    evs::BIGINT AS total_ev_registrations,
    (2000000 * stations + abs(people)) // nullif(2 * people, 0) / 10 AS stations_per_100k,
    (2000000 * evs + sign(evs) * abs(people)) // nullif(2 * people, 0) / 10 AS ev_adoption_rate,
    sign(evs) * (((2000000 * abs(evs) + stations) // (2 * stations) + 50000) // 100000) / 10
        AS evs_per_station,
    area::BIGINT AS total_area_sq_miles,
    (2000000 * stations + abs(area)) // nullif(2 * area, 0) / 1000 AS stations_per_1000sqmi
FROM sums
