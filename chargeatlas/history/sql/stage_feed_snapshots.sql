-- uses: cleaned_feed
SELECT DISTINCT ON (snapshot_at, station_id) * FROM cleaned_feed ORDER BY record_id DESC
