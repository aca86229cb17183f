-- uses: stg_stations
SELECT *, has_dc_fast AND status = 'Open' AS is_open_dc_fast
FROM stg_stations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
