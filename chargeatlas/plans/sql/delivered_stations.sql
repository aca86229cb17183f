-- uses: latest_poll, download_as_feed AS station_feed, typed_feed
SELECT *, (SELECT polled_at FROM latest_poll) AS _ingested_at
FROM typed_feed
WHERE EXISTS (FROM latest_poll)
