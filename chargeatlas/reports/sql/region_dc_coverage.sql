-- uses: stations_by_state
SELECT
    region,
    count(*) AS state_count,
    sum(states.total_dc_fast_ports_partial)::BIGINT AS total_dc_fast_ports_partial,
    count(*) FILTER (states.total_dc_fast_ports_partial > 0) AS states_with_dc_ports
FROM stations_by_state AS states
JOIN dim_geography USING (state)
WHERE region IS NOT NULL
GROUP BY region
