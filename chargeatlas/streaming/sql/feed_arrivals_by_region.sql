-- uses: typed_feed
SELECT
    snapshot_at, region,
    count(*) AS record_count,
    count(*) FILTER (list_has_any(ev_connector_types, ['CCS', 'CHADEMO', 'TESLA', 'J3400']))
        AS dc_fast_records,
    count(*) FILTER (received_at > snapshot_at + INTERVAL 24 HOURS) AS late_records,
    max(received_at) AS last_received_at
FROM typed_feed
LEFT JOIN dim_geography USING (state)
GROUP BY ALL
