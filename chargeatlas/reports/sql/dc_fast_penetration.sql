-- uses: stations_by_state
SELECT row_number() OVER (ORDER BY dc_fast_pct DESC, total_stations DESC, state)::INTEGER AS rank, *
FROM (
    SELECT
        state, total_stations, stations_with_dc_fast,
        floor(stations_with_dc_fast / total_stations * 1000 + 0.5) / 10 AS dc_fast_pct
    FROM stations_by_state
)
QUALIFY rank <= 20
