-- uses: typed_feed
SELECT * REPLACE (ifnull(array_to_string(ev_connector_types, ' '), '') AS ev_connector_types)
FROM typed_feed
