-- uses: delivered_stations AS ev_stations, delivered_registrations AS ev_registrations
-- uses: delivered_population AS census_population, adoption_vs_infrastructure
SELECT * FROM adoption_vs_infrastructure
