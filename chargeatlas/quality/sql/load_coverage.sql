SELECT
    'ev_stations' AS table_name, NULL::INTEGER AS year, count(*) AS row_count,
    count(DISTINCT station_id) AS key_count, max(_ingested_at) AS last_ingested_at
FROM ev_stations
UNION ALL
SELECT
    'ev_registrations', year, count(*), count(DISTINCT upper(trim(state, ' '))), max(_ingested_at)
FROM ev_registrations
GROUP BY year
UNION ALL
SELECT 'census_population', year, count(*), count(DISTINCT state_fips), max(_ingested_at)
FROM census_population
GROUP BY year
