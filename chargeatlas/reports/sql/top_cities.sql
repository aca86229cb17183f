-- uses: stations_by_city
SELECT
    row_number() OVER (ORDER BY total_stations DESC, state, city)::INTEGER AS rank,
    state, city, total_stations
FROM stations_by_city
QUALIFY rank <= 20
