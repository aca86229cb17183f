-- uses: cleaned_feed
SELECT DISTINCT ON (station_id)
    station_id, record_id, state, city, status, has_dc_fast, level2_ports, dc_fast_ports,
    updated_at,
    min(snapshot_at) OVER station AS first_seen_at,
    max(snapshot_at) OVER station AS last_seen_at,
    count(*) OVER station AS record_count
FROM cleaned_feed
WINDOW station AS (PARTITION BY station_id)
ORDER BY updated_at DESC NULLS LAST, snapshot_at DESC, record_id DESC
