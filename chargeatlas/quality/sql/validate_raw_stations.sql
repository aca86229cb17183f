WITH verdicts AS (
    SELECT
        station_id,
        station_id IS NULL AS missing_id,
        count(station_id) OVER (PARTITION BY station_id, _ingested_at) > 1 AS repeated_id,
        (state IN (SELECT state FROM dim_geography)) IS NOT TRUE AS unknown_state,
        (status_code IN ('E', 'P', 'T')) IS NOT TRUE AS unknown_status,
        (abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0))
            IS NOT TRUE AS bad_coordinates,
        (ev_level1_evse_num < 0 OR ev_level2_evse_num < 0 OR ev_dc_fast_num < 0) IS TRUE
            AS negative_ports,
        ifnull(len(ev_connector_types), 0) = 0 AS no_connectors
    FROM ev_stations
),
long AS (
    FROM (SELECT *, greatest(*COLUMNS(* EXCLUDE (station_id))) AS any_rule FROM verdicts)
    UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (station_id))))
)
SELECT
    rule, count(failed) AS checked_rows, count(*) FILTER (failed) AS failed_rows,
    count(DISTINCT station_id) FILTER (failed) AS failed_stations
FROM unnest([
    'missing_id', 'repeated_id', 'unknown_state', 'unknown_status', 'bad_coordinates',
    'negative_ports', 'no_connectors', 'any_rule'
]) AS rules (rule)
LEFT JOIN long USING (rule)
GROUP BY rule
