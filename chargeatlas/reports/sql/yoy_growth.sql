-- uses: stations_over_time
SELECT
    this.year,
    this.cumulative_stations AS total_stations,
    earlier.cumulative_stations AS prior_total,
    (200 * (total_stations - prior_total) + prior_total) // (2 * prior_total) AS yoy_pct
FROM stations_over_time AS this
LEFT JOIN stations_over_time AS earlier ON earlier.year = this.year - 1
