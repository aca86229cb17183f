-- uses: csv_records
SELECT
    file_id,
    cells[list_position(header, 'ID')] AS station_id,
    cells[list_position(header, 'Station Name')] AS station_name,
    cells[list_position(header, 'City')] AS city,
    cells[list_position(header, 'State')] AS state,
    cells[list_position(header, 'ZIP')] AS zip,
    cells[list_position(header, 'Latitude')] AS latitude,
    cells[list_position(header, 'Longitude')] AS longitude,
    nullif(cells[list_position(header, 'EV Level1 EVSE Num')], '') AS ev_level1_evse_num,
    nullif(cells[list_position(header, 'EV Level2 EVSE Num')], '') AS ev_level2_evse_num,
    nullif(cells[list_position(header, 'EV DC Fast Count')], '') AS ev_dc_fast_num,
    cells[list_position(header, 'EV Connector Types')] AS ev_connector_types,
    cells[list_position(header, 'Status Code')] AS status_code,
    nullif(cells[list_position(header, 'Open Date')], '') AS open_date,
    nullif(cells[list_position(header, 'Updated At')], '') AS updated_at
FROM csv_records
WHERE source = 'stations'
