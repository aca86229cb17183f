-- uses: snapshot_calendar
WITH listings AS (SELECT * FROM stage_feed_snapshots JOIN snapshot_calendar USING (snapshot_at)),
spells AS (
    SELECT
        station_id, min(snapshot_at) AS started_at, max(day) + 1 AS day,
        (station_id, min(day) - 1) IN (SELECT station_id, day FROM listings) AS start_is_known
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day) AS island
        FROM listings
        WHERE status = 'Temp Unavailable'
    )
    GROUP BY station_id, island
)
SELECT
    station_id, started_at, snapshot_at AS ended_at, start_is_known,
    CASE
        WHEN snapshot_at IS NULL THEN 'ongoing'
        WHEN status IS NULL THEN 'delisted'
        WHEN status = 'Open' THEN 'recovered'
        ELSE 'reclassified'
    END AS outcome,
    if(start_is_known, floor(epoch(snapshot_at) - epoch(started_at)) / 3600, NULL) AS hours_down
FROM spells
LEFT JOIN snapshot_calendar USING (day)
LEFT JOIN stage_feed_snapshots USING (station_id, snapshot_at)
