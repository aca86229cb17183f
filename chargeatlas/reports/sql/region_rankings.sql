-- uses: stations_by_region
SELECT *, row_number() OVER (ORDER BY evs_per_station DESC, station_rank)::INTEGER AS gap_rank
FROM (
    SELECT
        region, ifnull(label, region) AS region_label, total_stations, evs_per_station,
        row_number() OVER (ORDER BY total_stations DESC, region)::INTEGER AS station_rank
    FROM stations_by_region
    LEFT JOIN (
        VALUES ('NE', 'Northeast'), ('SE', 'Southeast'), ('MW', 'Midwest'), ('SW', 'Southwest'),
            ('W', 'West')
    ) AS names (region, label) USING (region)
)
