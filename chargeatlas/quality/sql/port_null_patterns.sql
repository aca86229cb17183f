SELECT
    ev_level2_evse_num IS NOT NULL AS level2_reported,
    ev_dc_fast_num IS NOT NULL AS dc_reported,
    count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM ev_stations) AS share_pct
FROM ev_stations
GROUP BY 1, 2
