-- uses: stage_feed_snapshots
SELECT
    snapshot_at,
    row_number() OVER in_time AS day,
    lag(snapshot_at) OVER in_time AS previous_snapshot_at,
    lead(snapshot_at) OVER in_time AS next_snapshot_at
FROM (SELECT DISTINCT snapshot_at FROM stage_feed_snapshots)
WINDOW in_time AS (ORDER BY snapshot_at)
