-- uses: snapshot_calendar, stg_registrations
WITH totals AS (
    SELECT
        day, snapshot_at, state, count(*) AS stations, count(*) FILTER (status = 'Open') AS running
    FROM stage_feed_snapshots
    JOIN snapshot_calendar USING (snapshot_at)
    GROUP BY ALL
),
gaps AS (
    SELECT
        now.snapshot_at, now.state, now.stations AS total_stations, now.running AS open_stations,
        if(now.day = 1, NULL, now.stations - ifnull(was.stations, 0)) AS station_change,
        sign(ev_count)
            * (((2000000 * abs(ev_count) + now.stations) // (2 * now.stations) + 50000) // 100000)
            / 10 AS evs_per_station
    FROM totals AS now
    LEFT JOIN totals AS was ON was.day = now.day - 1 AND was.state IS NOT DISTINCT FROM now.state
    LEFT JOIN stg_registrations AS evs ON evs.state = now.state AND evs.year = 2024
)
SELECT *, CASE WHEN evs_per_station IS NOT NULL THEN
    row_number() OVER (PARTITION BY snapshot_at ORDER BY evs_per_station DESC, state)::INTEGER
END AS gap_rank
FROM gaps
