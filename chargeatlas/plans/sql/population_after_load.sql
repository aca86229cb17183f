-- uses: delivered_population
SELECT * FROM census_population ANTI JOIN final_census_answers USING (year)
UNION ALL
SELECT * FROM delivered_population
