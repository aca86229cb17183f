-- uses: stg_stations
WITH yearly AS (
    SELECT
        state, city, year(open_date)::INTEGER AS year, count(*) AS new_stations,
        count(*) FILTER (has_dc_fast) AS new_dc_fast_stations
    FROM stg_stations
    WHERE year(open_date) BETWEEN 2000 AND 2026
    GROUP BY ALL
)
SELECT
    *,
    sum(new_stations) OVER town::BIGINT AS cumulative_stations,
    sum(new_dc_fast_stations) OVER town::BIGINT AS cumulative_dc_fast,
    CASE WHEN lag(year) OVER town = year - 1 THEN
        (199 * new_stations + cumulative_stations) // (2 * (cumulative_stations - new_stations))
    END AS yoy_pct
FROM yearly
WINDOW town AS (PARTITION BY state, city ORDER BY year)
