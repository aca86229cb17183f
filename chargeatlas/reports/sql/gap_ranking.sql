-- uses: adoption_vs_infrastructure
SELECT
    row_number() OVER (ORDER BY evs_per_station DESC, state)::INTEGER AS rank,
    state, state_name, ev_count, total_stations, evs_per_station
FROM adoption_vs_infrastructure
WHERE evs_per_station IS NOT NULL
QUALIFY rank <= 20
