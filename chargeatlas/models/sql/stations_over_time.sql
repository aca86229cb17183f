-- uses: stg_stations
WITH dated AS (
    SELECT year(open_date)::INTEGER AS opened, has_dc_fast
    FROM stg_stations
    WHERE open_date BETWEEN DATE '2000-01-01' AND DATE '2026-12-31'
)
SELECT
    year,
    count(*) FILTER (opened = year) AS new_stations,
    count(*) FILTER (opened = year AND has_dc_fast) AS new_dc_fast_stations,
    count(*) FILTER (opened = year AND NOT has_dc_fast) AS new_l2_only_stations,
    count(*) AS cumulative_stations,
    count(*) FILTER (has_dc_fast) AS cumulative_dc_fast,
    count(*) FILTER (NOT has_dc_fast) AS cumulative_l2_only
FROM (SELECT DISTINCT opened AS year FROM dated)
JOIN dated ON opened <= year
GROUP BY year
