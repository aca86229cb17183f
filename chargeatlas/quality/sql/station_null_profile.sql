WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ev_stations)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(name) AS total_rows,
    count(name) FILTER (text IS NULL OR (name = 'ev_connector_types' AND text = '[]'))
        AS missing_count,
    100 * missing_count / nullif(total_rows, 0) AS missing_pct,
    count(name) FILTER (trim(text, ' ') = '') AS blank_count
FROM (DESCRIBE ev_stations)
LEFT JOIN cells ON name = column_name
GROUP BY column_name
