-- uses: adoption_vs_infrastructure
SELECT *, 100 * stations_needed / nullif(sum(stations_needed) OVER (), 0) AS shortfall_share_pct
FROM (
    SELECT
        state, ev_count, total_stations, ceil(ev_count / 50)::BIGINT AS stations_required,
        greatest(0, stations_required - total_stations) AS stations_needed
    FROM adoption_vs_infrastructure
    WHERE ev_count IS NOT NULL
)
