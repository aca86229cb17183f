-- uses: stage_feed_snapshots
-- Observations of one run have the same difference between their two row numbers.
WITH runs AS (
    SELECT station_id, status, min(snapshot_at) AS since, first(state ORDER BY snapshot_at) AS state
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at)
                - row_number() OVER (PARTITION BY station_id, status ORDER BY snapshot_at) AS run
        FROM stage_feed_snapshots
    )
    GROUP BY station_id, status, run
)
SELECT
    station_id, since AS snapshot_at, state, lag(status) OVER station AS from_status,
    status AS to_status, lag(since) OVER station AS previous_since
FROM runs
WINDOW station AS (PARTITION BY station_id ORDER BY since)
QUALIFY from_status IS NOT NULL
