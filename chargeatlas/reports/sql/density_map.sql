-- uses: ev_density
SELECT state, 'US-' || state AS iso_code, state_name, stations_per_100k, total_stations
FROM ev_density
WHERE stations_per_100k IS NOT NULL
