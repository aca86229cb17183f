-- uses: cleaned_feed
SELECT
    (updated_at AT TIME ZONE 'UTC')::DATE AS update_date, state,
    count(DISTINCT (station_id, updated_at)) AS update_count,
    min(updated_at) AS first_update_at, max(updated_at) AS last_update_at
FROM cleaned_feed
WHERE updated_at IS NOT NULL
GROUP BY ALL
