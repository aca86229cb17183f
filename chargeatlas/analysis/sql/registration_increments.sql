-- uses: stg_registrations
WITH known AS (
    SELECT state, year, ev_count FROM stg_registrations
    WHERE state IS NOT NULL AND year IS NOT NULL AND ev_count IS NOT NULL
)
SELECT
    this.*, earlier.year AS previous_year, ifnull(earlier.ev_count, 0) AS previous_count,
    greatest(0, this.ev_count - previous_count) AS new_evs
FROM known AS this
ASOF LEFT JOIN known AS earlier ON this.state = earlier.state AND this.year > earlier.year
