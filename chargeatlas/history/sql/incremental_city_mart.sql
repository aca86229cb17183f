-- uses: snapshot_calendar
WITH daily AS (
    SELECT day, snapshot_at, next_snapshot_at, {
        state: state,
        city: city,
        total_stations: count(*),
        open_stations: count(*) FILTER (status = 'Open'),
        total_level2_ports: sum(level2_ports)::BIGINT,
        stations_with_dc_fast: count(*) FILTER (has_dc_fast),
        total_dc_fast_ports_partial: sum(dc_fast_ports)::BIGINT
    } AS figures
    FROM stage_feed_snapshots
    JOIN snapshot_calendar USING (snapshot_at)
    GROUP BY day, snapshot_at, next_snapshot_at, state, city
),
changed AS (
    SELECT figures, max(snapshot_at) AS last_changed_at
    FROM daily
    ANTI JOIN (SELECT day + 1 AS day, figures FROM daily) USING (day, figures)
    GROUP BY figures
)
SELECT unnest(figures), last_changed_at
FROM daily
JOIN changed USING (figures)
WHERE next_snapshot_at IS NULL
