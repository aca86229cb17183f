-- uses: station_distances
SELECT station_id, state, other_id AS nearest_station_id, distance_km
FROM located_stations
LEFT JOIN (
    SELECT DISTINCT ON (station_id) station_id, other_id, distance_km
    FROM station_distances
    WHERE is_open_dc_fast AND distance_km <= 50
    ORDER BY distance_km, other_id
) USING (station_id)
WHERE station_id IS NOT NULL AND NOT has_dc_fast
