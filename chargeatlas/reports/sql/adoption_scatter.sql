-- uses: adoption_vs_infrastructure
SELECT
    state, state_name, ev_adoption_rate, stations_per_100k, evs_per_station, total_stations,
    greatest(total_stations / 200, 8) AS marker_size
FROM adoption_vs_infrastructure
WHERE evs_per_station IS NOT NULL
