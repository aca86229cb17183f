-- uses: stations_after_load AS ev_stations, stations_by_city
SELECT * FROM stations_by_city
