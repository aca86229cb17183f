-- uses: stations_by_city
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY total_stations DESC, city)::INTEGER AS rank,
    city, total_stations
FROM stations_by_city
QUALIFY rank <= 15
