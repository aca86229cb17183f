-- uses: stg_stations, stg_registrations, stg_population
SELECT
    state,
    count(status) AS total_stations,
    count(status) FILTER (region IS NOT NULL) AS in_regions,
    count(status) FILTER (open_date IS NULL) AS undated,
    count(*) FILTER (year(open_date) < 2000) AS before_timeline,
    count(*) FILTER (year(open_date) BETWEEN 2000 AND 2026) AS in_timeline,
    count(*) FILTER (year(open_date) > 2026) AS after_timeline,
    count(state_fips) > 0 AS has_geography,
    bool_or(state_fips IN (SELECT state_fips FROM stg_population WHERE population <> 0)) IS TRUE
        AS has_population,
    bool_or(state IN (
        SELECT state FROM stg_registrations WHERE year = 2024 AND ev_count IS NOT NULL
    )) IS TRUE AS has_registrations
FROM stg_stations
FULL JOIN dim_geography USING (state)
GROUP BY state
