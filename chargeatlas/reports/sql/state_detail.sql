-- uses: stations_by_state, ev_density, adoption_vs_infrastructure
SELECT
    states.state,
    coalesce(nullif(density.state_name, ''), nullif(gaps.state_name, ''), states.state)
        AS display_name,
    states.total_stations, states.stations_with_dc_fast, density.stations_per_100k,
    gaps.evs_per_station, gaps.infrastructure_gap_score
FROM stations_by_state AS states
LEFT JOIN ev_density AS density
    ON density.state = states.state AND density.stations_per_100k IS NOT NULL
LEFT JOIN adoption_vs_infrastructure AS gaps
    ON gaps.state = states.state AND gaps.evs_per_station IS NOT NULL
