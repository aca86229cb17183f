-- uses: stg_stations, stage_feed_snapshots
WITH offered AS (
    SELECT DISTINCT ON (station_id) * EXCLUDE (snapshot_at, record_id)
    FROM stage_feed_snapshots
    ORDER BY snapshot_at DESC
),
taken AS (
    SELECT offered.*, if(target.station_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM offered
    LEFT JOIN stg_stations AS target ON target.station_id = offered.station_id
    WHERE target.station_id IS NULL OR offered.updated_at > ifnull(target.updated_at, '-infinity')
)
SELECT * FROM taken
UNION ALL
SELECT *, 'kept' FROM stg_stations ANTI JOIN taken USING (station_id) WHERE station_id IS NOT NULL
