-- uses: located_stations
WITH cells AS (
    SELECT
        floor(latitude * 4)::INTEGER AS cell_y, floor(longitude * 4)::INTEGER AS cell_x,
        count(*) AS stations, count(*) FILTER (is_open_dc_fast) AS open_dc_fast_stations,
        sum(level2_ports)::BIGINT AS level2_ports
    FROM located_stations
    GROUP BY ALL
)
SELECT
    cell.*,
    sum(near.stations)::BIGINT AS nearby_stations,
    sum(near.open_dc_fast_stations)::BIGINT AS nearby_open_dc_fast
FROM cells AS cell
JOIN cells AS near
    ON near.cell_y BETWEEN cell.cell_y - 1 AND cell.cell_y + 1
    AND near.cell_x BETWEEN cell.cell_x - 1 AND cell.cell_x + 1
GROUP BY ALL
