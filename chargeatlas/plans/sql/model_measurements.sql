-- uses: stations_by_city, stations_over_time, stations_by_region
SELECT
    'stg_stations' AS model, 'curated' AS layer, 'view' AS kind,
    count(*) AS row_count, count(*) AS station_total
FROM stg_stations
UNION ALL
SELECT 'stg_registrations', 'curated', 'view', count(*), NULL FROM stg_registrations
UNION ALL
SELECT 'stg_population', 'curated', 'view', count(*), NULL FROM stg_population
UNION ALL
SELECT model, 'analytics', 'table', row_count, ifnull(stations, 0)::BIGINT
FROM (
    SELECT 'stations_by_state', count(*), sum(total_stations) FROM stations_by_state
    UNION ALL
    SELECT 'stations_by_city', count(*), sum(total_stations) FROM stations_by_city
    UNION ALL
    SELECT 'ev_density', count(*), sum(total_stations) FROM ev_density
    UNION ALL
    SELECT 'adoption_vs_infrastructure', count(*), sum(total_stations)
    FROM adoption_vs_infrastructure
    UNION ALL
    SELECT 'stations_by_region', count(*), sum(total_stations) FROM stations_by_region
    UNION ALL
    SELECT 'stations_over_time', count(*), sum(new_stations) FROM stations_over_time
) AS marts (model, row_count, stations)
