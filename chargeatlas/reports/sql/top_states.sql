-- uses: stations_by_state
SELECT
    row_number() OVER (ORDER BY total_stations DESC, state)::INTEGER AS rank,
    state, total_stations
FROM stations_by_state
QUALIFY rank <= 15
