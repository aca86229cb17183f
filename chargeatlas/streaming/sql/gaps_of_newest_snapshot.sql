-- uses: newest_snapshot AS ev_stations, adoption_vs_infrastructure
SELECT
    state, (SELECT max(snapshot_at) FROM newest_snapshot) AS snapshot_at,
    total_stations, open_stations, stations_with_dc_fast, stations_per_100k,
    ev_count, evs_per_station
FROM adoption_vs_infrastructure
