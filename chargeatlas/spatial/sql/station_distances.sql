-- uses: located_stations
-- Every two identified stations within half a degree of latitude, which is more than 50 km.
SELECT
    one.station_id, other.station_id AS other_id, other.is_open_dc_fast,
    2 * 6371.0088 * asin(sqrt(least(
        1,
        sin(radians(other.latitude - one.latitude) / 2) ** 2
            + cos(radians(one.latitude)) * cos(radians(other.latitude))
            * sin(radians(other.longitude - one.longitude) / 2) ** 2
    ))) AS distance_km
FROM located_stations AS one
JOIN located_stations AS other ON other.latitude BETWEEN one.latitude - 0.5 AND one.latitude + 0.5
WHERE one.station_id IS NOT NULL AND other.station_id IS NOT NULL
