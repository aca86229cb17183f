-- uses: final_census_answers
SELECT
    repeat('0', 2 - length(record.state)) || record.state AS state_fips,
    record.name AS state_name, year, record.population, fetched_at AS _ingested_at
FROM (SELECT year, fetched_at, unnest(records) AS record FROM final_census_answers)
