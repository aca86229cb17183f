-- uses: adoption_vs_infrastructure
SELECT
    ifnull(sum(total_stations), 0)::BIGINT AS total_stations,
    ifnull(sum(ev_count), 0)::BIGINT AS total_ev_registrations,
    avg(stations_per_100k) AS mean_stations_per_100k,
    count(*) FILTER (evs_per_station > 50) AS states_over_threshold
FROM adoption_vs_infrastructure
