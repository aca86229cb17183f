-- uses: adoption_vs_infrastructure
WITH points AS (
    SELECT state, ev_adoption_rate AS x, stations_per_100k AS y
    FROM adoption_vs_infrastructure
    WHERE x IS NOT NULL AND y IS NOT NULL
),
line AS (
    SELECT
        covar_pop(x, y) / var_pop(x) AS slope,
        avg(y) - slope * avg(x) AS intercept,
        if(count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
    FROM points
    HAVING count(DISTINCT x) > 1
)
SELECT
    state, x AS ev_adoption_rate, y AS stations_per_100k,
    intercept + slope * x AS expected_per_100k, y < expected_per_100k - 0.000001 AS underserved,
    slope, intercept, r_squared
FROM points
LEFT JOIN line ON TRUE
