WITH newest AS (
    SELECT DISTINCT ON (1, 2, 3)
        upper(trim(state, ' ')) AS code, year, upper(trim(vehicle_type, ' ')) AS kind, ev_count
    FROM ev_registrations
    WHERE kind IN ('BEV', 'PHEV', 'ALL')
    ORDER BY _ingested_at DESC NULLS FIRST, ev_count DESC NULLS LAST
)
SELECT
    code AS state, year,
    max(ev_count) FILTER (kind = 'BEV') AS bev_count,
    max(ev_count) FILTER (kind = 'PHEV') AS phev_count,
    max(ev_count) FILTER (kind = 'ALL') AS all_count,
    100 * bev_count / nullif(bev_count + phev_count, 0) AS bev_share_pct,
    all_count - bev_count - phev_count AS difference
FROM newest
GROUP BY code, year
