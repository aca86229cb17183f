-- uses: snapshot_calendar
WITH carried AS (
    SELECT staged.* REPLACE (next_snapshot_at AS snapshot_at)
    FROM stage_feed_snapshots AS staged
    JOIN snapshot_calendar USING (snapshot_at)
)
SELECT
    snapshot_at, previous_snapshot_at, station_id,
    CASE
        WHEN was.record_id IS NULL THEN 'added'
        WHEN now.record_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    if(change_type = 'removed', was.state, now.state) AS state,
    CASE WHEN change_type = 'changed' THEN concat_ws(
        ',',
        if(now.city IS DISTINCT FROM was.city, 'city', NULL),
        if(now.dc_fast_ports <> was.dc_fast_ports, 'dc_fast_ports', NULL),
        if(now.has_dc_fast <> was.has_dc_fast, 'has_dc_fast', NULL),
        if(now.latitude IS DISTINCT FROM was.latitude, 'latitude', NULL),
        if(now.level1_ports <> was.level1_ports, 'level1_ports', NULL),
        if(now.level2_ports <> was.level2_ports, 'level2_ports', NULL),
        if(now.longitude IS DISTINCT FROM was.longitude, 'longitude', NULL),
        if(now.open_date IS DISTINCT FROM was.open_date, 'open_date', NULL),
        if(now.state IS DISTINCT FROM was.state, 'state', NULL),
        if(now.station_name IS DISTINCT FROM was.station_name, 'station_name', NULL),
        if(now.status <> was.status, 'status', NULL),
        if(now.zip IS DISTINCT FROM was.zip, 'zip', NULL)
    ) END AS changed_columns
FROM stage_feed_snapshots AS now
FULL JOIN carried AS was USING (snapshot_at, station_id)
JOIN snapshot_calendar USING (snapshot_at)
WHERE day > 1 AND changed_columns IS DISTINCT FROM ''
