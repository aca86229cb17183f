SELECT
    *,
    100 * row_count / sum(row_count) OVER (PARTITION BY dc_count_missing) AS pct_of_count_group,
    100 * row_count / sum(row_count) OVER (PARTITION BY has_dc_fast) AS pct_of_flag_group
FROM (
    SELECT
        ev_dc_fast_num IS NULL AS dc_count_missing,
        list_has_any(ev_connector_types, ['CCS', 'CHADEMO', 'TESLA', 'J3400']) IS TRUE
            AS has_dc_fast,
        count(*) AS row_count
    FROM ev_stations
    GROUP BY 1, 2
)
