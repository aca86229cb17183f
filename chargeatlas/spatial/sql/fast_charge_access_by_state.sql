-- uses: nearest_dc_fast_station
SELECT
    state,
    count(*) AS slow_stations,
    count(*) - count(nearest_station_id) AS out_of_reach,
    avg(if(distance_km <= 5, 100, 0)) AS within_5km_pct,
    avg(if(distance_km <= 25, 100, 0)) AS within_25km_pct,
    avg(if(distance_km <= 50, 100, 0)) AS within_50km_pct
FROM nearest_dc_fast_station
GROUP BY state
