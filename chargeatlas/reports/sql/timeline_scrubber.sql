-- uses: stations_over_time
SELECT
    target::INTEGER AS target_year,
    (SELECT year FROM stations_over_time ORDER BY abs(year - target), year LIMIT 1) AS nearest_year,
    (SELECT max(year) FROM stations_over_time WHERE year <= target) AS as_of_year,
    (SELECT sum(new_stations)::BIGINT FROM stations_over_time WHERE year <= target) AS total_as_of
FROM generate_series(1998, 2028) AS slider (target)
