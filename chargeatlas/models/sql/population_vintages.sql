-- One census row per state number and vintage.
SELECT DISTINCT ON (state_fips, year) state_fips, state_name, year, population
FROM (SELECT * REPLACE (trim(state_name, ' ') AS state_name) FROM census_population)
ORDER BY _ingested_at DESC NULLS FIRST, population DESC NULLS LAST, state_name
