-- uses: read_station_csv
SELECT * EXCLUDE (file_id), 'ELEC' AS fuel_type_code, 'US' AS country FROM read_station_csv
