SELECT
    status_code,
    ifnull(MAP {'E': 'Open', 'P': 'Planned', 'T': 'Temp Unavailable'}[status_code], 'Unknown')
        AS status,
    count(*) AS row_count,
    (SELECT count(*) FROM ev_stations) AS total_rows,
    100 * count(*) / (SELECT count(*) FROM ev_stations) AS share_pct
FROM ev_stations
GROUP BY status_code
