-- uses: stations_by_state
SELECT row_number() OVER (ORDER BY open_rate_pct, total_stations DESC, state)::INTEGER AS rank, *
FROM (
    SELECT
        state, total_stations, open_stations, 100 * open_stations / total_stations AS open_rate_pct
    FROM stations_by_state
)
