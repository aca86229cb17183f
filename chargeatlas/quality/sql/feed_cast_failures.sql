-- uses: typed_feed
WITH cells AS (
    SELECT raw.snapshot_at, unnest([
        {field: 'station_id', text: raw.station_id, lost: typed.station_id IS NULL},
        {field: 'latitude', text: raw.latitude, lost: typed.latitude IS NULL},
        {field: 'longitude', text: raw.longitude, lost: typed.longitude IS NULL},
        {field: 'ev_level1_evse_num', text: raw.ev_level1_evse_num,
            lost: typed.ev_level1_evse_num IS NULL},
        {field: 'ev_level2_evse_num', text: raw.ev_level2_evse_num,
            lost: typed.ev_level2_evse_num IS NULL},
        {field: 'ev_dc_fast_num', text: raw.ev_dc_fast_num, lost: typed.ev_dc_fast_num IS NULL},
        {field: 'open_date', text: raw.open_date, lost: typed.open_date IS NULL},
        {field: 'updated_at', text: raw.updated_at, lost: typed.updated_at IS NULL}
    ], recursive := true)
    FROM station_feed AS raw
    JOIN typed_feed AS typed USING (record_id)
),
counts AS (
    SELECT
        snapshot_at, field,
        count(*) AS record_count,
        count(*) FILTER (ifnull(trim(text, ' '), '') = '') AS missing_count,
        count(*) FILTER (NOT lost) AS converted_count,
        record_count - missing_count - converted_count AS failed_count
    FROM cells
    GROUP BY snapshot_at, field
),
worst AS (
    SELECT DISTINCT ON (snapshot_at, field) snapshot_at, field, text AS top_bad_value
    FROM cells
    WHERE lost AND trim(text, ' ') <> ''
    GROUP BY snapshot_at, field, text
    ORDER BY count(*) DESC, text
)
SELECT * FROM counts LEFT JOIN worst USING (snapshot_at, field)
