SELECT
    nullif(state, '') AS state,
    nullif(state_name, '') AS state_name,
    nullif(state_fips, '') AS state_fips,
    nullif(region, '') AS region,
    area_sq_miles
FROM dim_geography
