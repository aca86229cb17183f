-- uses: stg_stations
WITH totals AS (
    SELECT state, year, count(*) AS total
    FROM generate_series(2016, 2025) AS years (year)
    JOIN stg_stations ON year(open_date) BETWEEN 2000 AND year
    GROUP BY state, year
),
lines AS (
    SELECT
        state, count(*)::INTEGER AS fitted_years, max(total) FILTER (year = 2025) AS stations_2025,
        covar_pop(year, ln(total)) / var_pop(year) AS slope,
        avg(year) AS mean_year, avg(ln(total)) AS mean_log,
        unnest([2026, 2027, 2028]) AS forecast_year
    FROM totals
    GROUP BY state
    HAVING count(*) >= 3
)
SELECT
    state, forecast_year, fitted_years, stations_2025, exp(slope) AS growth_factor,
    exp(mean_log + slope * (forecast_year - mean_year)) AS forecast_stations
FROM lines
