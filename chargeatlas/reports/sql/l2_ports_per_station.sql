-- uses: stations_by_state
SELECT row_number() OVER (ORDER BY l2_per_station, total_stations DESC, state)::INTEGER AS rank, *
FROM (
    SELECT
        state, total_stations, total_level2_ports,
        floor(total_level2_ports / total_stations * 10 + 0.5) / 10 AS l2_per_station
    FROM stations_by_state
)
QUALIFY rank <= 20
