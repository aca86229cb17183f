-- uses: registrations_after_load AS ev_registrations
-- uses: population_after_load AS census_population, stations_by_region
SELECT * FROM stations_by_region
