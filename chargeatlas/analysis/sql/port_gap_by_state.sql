-- uses: adoption_vs_infrastructure
WITH states AS (
    SELECT
        state, total_stations,
        ifnull((
            SELECT sum(greatest(1, level2_ports, dc_fast_ports, level2_ports + dc_fast_ports))
            FROM stg_stations
            WHERE state = mart.state AND status = 'Open'
        ), 0)::BIGINT AS open_ports,
        ev_count, evs_per_station
    FROM adoption_vs_infrastructure AS mart
    WHERE ev_count IS NOT NULL
),
gaps AS (
    SELECT
        *,
        (2000000 * ev_count + sign(ev_count) * open_ports) // nullif(2 * open_ports, 0)
            AS millionths,
        (millionths + sign(millionths) * 50000) // 100000 / 10 AS evs_per_open_port
    FROM states
)
SELECT
    * EXCLUDE (millionths),
    row_number() OVER (ORDER BY evs_per_station DESC, state)::INTEGER AS station_gap_rank,
    row_number() OVER (ORDER BY evs_per_open_port DESC NULLS FIRST, state)::INTEGER
        AS port_gap_rank,
    station_gap_rank - port_gap_rank AS places_worse
FROM gaps
