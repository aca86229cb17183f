-- uses: adoption_vs_infrastructure
SELECT
    'nation' AS scope, NULL::VARCHAR AS region,
    count(evs_per_station) AS states_with_gap, avg(evs_per_station) AS mean_evs_per_station
FROM adoption_vs_infrastructure
UNION ALL
SELECT 'region', region, count(evs_per_station), avg(evs_per_station)
FROM adoption_vs_infrastructure
JOIN dim_geography USING (state)
WHERE region IS NOT NULL
GROUP BY region
