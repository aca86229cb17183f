-- uses: stations_over_time
SELECT
    frame.year AS frame_year, point.year, point.cumulative_l2_only, point.cumulative_dc_fast,
    point.cumulative_l2_only + point.cumulative_dc_fast AS total_stations
FROM stations_over_time AS frame
JOIN stations_over_time AS point ON point.year <= frame.year
