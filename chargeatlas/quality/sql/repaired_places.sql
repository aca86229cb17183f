-- uses: stg_stations, misplaced_stations
WITH placed AS (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
        AS is_located
    FROM (
        SELECT
            staged.station_id, staged.state AS staged_state, staged.city AS staged_city,
            nullif(upper(trim(staged.state, ' ')), '') AS own_state,
            coalesce(likely_latitude, staged.latitude) AS latitude,
            coalesce(likely_longitude, staged.longitude) AS longitude,
            fault IS NOT NULL AS position_repaired
        FROM stg_stations AS staged
        LEFT JOIN misplaced_stations AS found
            ON found.station_id IS NOT DISTINCT FROM staged.station_id
            AND fault IN ('swapped', 'wrong_sign')
    )
),
neighbours AS (
    SELECT DISTINCT ON (one.station_id)
        one.station_id AS asking, other.own_state AS given,
        2 * 6371.0088 * asin(sqrt(least(
            1,
            sin(radians(other.latitude - one.latitude) / 2) ** 2
                + cos(radians(one.latitude)) * cos(radians(other.latitude))
                * sin(radians(other.longitude - one.longitude) / 2) ** 2
        ))) AS distance_km
    FROM (FROM placed WHERE is_located AND own_state IS NULL) AS one,
        (FROM placed WHERE is_located AND own_state IS NOT NULL AND station_id IS NOT NULL) AS other
    ORDER BY distance_km, other.station_id
)
SELECT
    station_id, staged_state, staged_city, coalesce(own_state, given) AS state,
    latitude, longitude, position_repaired, given IS NOT NULL AS state_inferred
FROM placed
LEFT JOIN neighbours ON asking IS NOT DISTINCT FROM station_id AND distance_km <= 25
