-- uses: adoption_vs_infrastructure
WITH totals AS (
    SELECT
        ifnull(sum(total_stations), 0)::BIGINT AS stations,
        ifnull(sum(ev_count), 0)::BIGINT AS evs,
        ifnull((20 * evs + sign(evs) * stations) // nullif(2 * stations, 0), 0) AS gap_tenths
    FROM adoption_vs_infrastructure
),
labelled AS (
    SELECT *, list_transform([10 * stations, 10 * evs, gap_tenths], lambda tenths: CASE
        WHEN tenths >= 10000000 THEN printf('%.2fM', (tenths + 50000) // 100000 / 100)
        WHEN tenths >= 10000 THEN printf('%.1fk', (tenths + 500) // 1000 / 10)
        WHEN tenths % 10 = 0 THEN (tenths // 10)::VARCHAR
        ELSE printf('%.1f', tenths / 10)
    END) AS labels
    FROM totals
)
SELECT
    stations AS total_stations, evs AS total_ev_registrations,
    gap_tenths / 10 AS avg_evs_per_station,
    labels[1] AS stations_label, labels[2] AS registrations_label, labels[3] AS gap_label
FROM labelled
