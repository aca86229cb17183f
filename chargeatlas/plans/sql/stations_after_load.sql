-- uses: delivered_stations
WITH due AS (
    FROM latest_poll WHERE NOT EXISTS (FROM ev_stations WHERE _ingested_at >= source_updated_at)
)
SELECT * FROM delivered_stations WHERE EXISTS (FROM due)
UNION ALL
SELECT * FROM ev_stations WHERE NOT EXISTS (FROM due)
