-- uses: population_vintages
SELECT DISTINCT ON (state_fips) * FROM population_vintages ORDER BY year DESC NULLS FIRST
