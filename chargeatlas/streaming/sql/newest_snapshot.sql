-- uses: typed_feed
SELECT *, snapshot_at AS _ingested_at FROM typed_feed QUALIFY snapshot_at = max(snapshot_at) OVER ()
