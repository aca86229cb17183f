SELECT * EXCLUDE (fuel_type_code, country) REPLACE (
    try_cast(regexp_extract(station_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS station_id,
    try_cast(
        regexp_extract(latitude, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
    ) AS latitude,
    try_cast(
        regexp_extract(longitude, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
    ) AS longitude,
    try_cast(regexp_extract(ev_level1_evse_num, '^ *([+-]?\d+) *$', 1) AS BIGINT)
        AS ev_level1_evse_num,
    try_cast(regexp_extract(ev_level2_evse_num, '^ *([+-]?\d+) *$', 1) AS BIGINT)
        AS ev_level2_evse_num,
    try_cast(regexp_extract(ev_dc_fast_num, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS ev_dc_fast_num,
    regexp_extract_all(ifnull(ev_connector_types, ''), '[^[:space:]]+') AS ev_connector_types,
    try_cast(regexp_extract(open_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS open_date,
    try_cast(
        regexp_extract(
            updated_at,
            '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z| UTC|[+-]\d\d:\d\d)? *$',
            1
        ) || ifnull(nullif(regexp_extract(updated_at, '([+-]\d\d:\d\d) *$', 1), ''), 'Z')
        AS TIMESTAMPTZ
    ) AS updated_at
)
FROM station_feed
WHERE fuel_type_code = 'ELEC' AND country = 'US'
