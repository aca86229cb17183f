-- uses: stations_by_city
SELECT
    state, count(*) AS city_count, any_value(total)::BIGINT AS total_stations,
    first(city ORDER BY stations DESC, city) AS top_city,
    max(stations / total) AS top_city_share,
    sum((stations / total) ** 2) AS concentration_index,
    1 + count(*) FILTER (2 * so_far < total) AS cities_for_half
FROM (
    SELECT
        state, city, total_stations AS stations,
        sum(total_stations) OVER (PARTITION BY state) AS total,
        sum(total_stations) OVER (PARTITION BY state ORDER BY total_stations DESC, city) AS so_far
    FROM stations_by_city
    WHERE city <> ''
)
GROUP BY state
