-- uses: stage_feed_snapshots
WITH newest AS (
    SELECT staged.*, ev_connector_types, count(*) OVER (PARTITION BY staged.state) AS in_state
    FROM stage_feed_snapshots AS staged
    JOIN typed_feed USING (record_id)
    WHERE staged.snapshot_at = (SELECT max(snapshot_at) FROM stage_feed_snapshots)
)
SELECT
    state, connector,
    count(DISTINCT station_id) AS stations,
    count(DISTINCT station_id) FILTER (dc_fast_ports > 0) AS stations_with_dc_ports,
    100 * stations / any_value(in_state) AS share_pct,
    connector IN ('CCS', 'CHADEMO', 'TESLA', 'J3400') AS sets_dc_flag
FROM (SELECT *, unnest(ev_connector_types) AS connector FROM newest)
GROUP BY state, connector
