-- uses: snapshot_calendar
-- Consecutive days with equal values have the same difference between day and row number.
WITH islands AS (
    SELECT
        station_id, state, city, status, has_dc_fast, level2_ports, dc_fast_ports, day,
        day - row_number() OVER (
            PARTITION BY station_id, state, city, status, has_dc_fast, level2_ports, dc_fast_ports
            ORDER BY day
        ) AS island
    FROM stage_feed_snapshots
    JOIN snapshot_calendar USING (snapshot_at)
),
runs AS (
    SELECT * EXCLUDE (day), min(day) AS first_day, max(day) AS last_day FROM islands GROUP BY ALL
)
SELECT
    station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY first_day)::INTEGER AS version_no,
    opening.snapshot_at AS valid_from,
    closing.snapshot_at AS valid_to,
    closing.day IS NULL AS is_current,
    state, city, status, has_dc_fast, level2_ports, dc_fast_ports
FROM runs
JOIN snapshot_calendar AS opening ON opening.day = first_day
LEFT JOIN snapshot_calendar AS closing ON closing.day = last_day + 1
