-- uses: stage_feed_snapshots
SELECT
    state,
    count(DISTINCT station_id) AS built_stations,
    count(DISTINCT station_id) FILTER (status <> 'Open') AS stations_with_outage,
    sum(ports)::BIGINT AS port_days,
    sum(if(status = 'Open', 0, ports))::BIGINT AS port_days_down,
    100 * sum(if(status = 'Open', ports, 0)) / sum(ports) AS availability_pct
FROM (
    SELECT *, greatest(1, level2_ports, dc_fast_ports, level2_ports + dc_fast_ports) AS ports
    FROM stage_feed_snapshots
    WHERE status IN ('Open', 'Temp Unavailable')
)
GROUP BY state
