-- uses: station_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_id, other_id FROM station_distances WHERE distance_km <= 0.05
),
reached (station_id, other_id) AS (
    SELECT * FROM links
    UNION
    SELECT reached.station_id, links.other_id
    FROM reached
    JOIN links ON links.station_id = reached.other_id
)
SELECT
    station_id, site_id,
    count(*) OVER site AS site_stations,
    sum(level2_ports) OVER site::BIGINT AS site_level2_ports,
    bool_or(has_dc_fast) OVER site AS site_has_dc_fast
FROM (SELECT station_id, min(other_id) AS site_id FROM reached GROUP BY station_id)
JOIN located_stations USING (station_id)
WINDOW site AS (PARTITION BY site_id)
