-- uses: located_stations
WITH members AS (
    SELECT
        unnest(['nation', 'state ' || nullif(upper(trim(state, ' ')), '')]) AS area,
        floor(latitude) + 0.5 AS y, floor(longitude) + 0.5 AS x
    FROM located_stations
),
centres AS (
    SELECT DISTINCT ON (area) area, y AS north, x AS east
    FROM (SELECT area, y, x, count(*) AS stations FROM members GROUP BY ALL)
    ORDER BY stations DESC, y, x
),
areas AS (
    SELECT area, [north, east, 8 + 3 * quantile_disc(
        greatest(abs(y - north), least(abs(x - east), 360 - abs(x - east))), 0.5
    )] AS home
    FROM members
    JOIN centres USING (area)
    GROUP BY area, north, east
    HAVING count(*) >= 3 OR area = 'nation'
),
-- A position is read as it is, swapped and with the other sign, and held against each home.
wide AS (
    SELECT *, [
        [
            abs(p[1]) <= 90 AND abs(p[2]) <= 180 AND abs(p[1] - h[1]) <= h[3]
                AND least(abs(p[2] - h[2]), 360 - abs(p[2] - h[2])) <= h[3]
            FOR p IN readings
        ]
        FOR h IN [state_home, nation_home] IF h IS NOT NULL
    ] AS wide_fits
    FROM (
        SELECT
            station.*,
            [[latitude, longitude], [longitude, latitude], [latitude, -longitude]] AS readings,
            own.home AS state_home, nation.home AS nation_home
        FROM stg_stations AS station
        LEFT JOIN areas AS own ON own.area = 'state ' || upper(trim(state, ' '))
        LEFT JOIN areas AS nation ON nation.area = 'nation'
    )
),
cities AS (
    SELECT DISTINCT ON (place) place, north, east
    FROM (
        SELECT
            [state, city] AS place, count(*) AS stations,
            floor(latitude * 4) / 4 + 0.125 AS north, floor(longitude * 4) / 4 + 0.125 AS east
        FROM wide
        WHERE city <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180
            AND (latitude <> 0 OR longitude <> 0)
            AND NOT list_bool_or([NOT f[1] AND (f[2] OR f[3]) FOR f IN wide_fits])
        GROUP BY ALL
    )
    WHERE stations >= 3
    ORDER BY stations DESC, north, east
),
judged AS (
    SELECT *, if(north IS NULL, wide_fits, list_prepend(
        [
            abs(p[1]) <= 90 AND abs(p[2]) <= 180 AND abs(p[1] - north) <= 1
                AND (abs(p[2] - east) <= 1 OR abs(p[2] - east) >= 359)
            FOR p IN readings
        ],
        wide_fits
    )) AS fits
    FROM wide
    LEFT JOIN cities ON place IS NOT DISTINCT FROM [state, city]
)
SELECT
    station_id, state, city, latitude, longitude,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
            THEN 'missing'
        WHEN fits[1][1] THEN NULL
        WHEN list_bool_or([f[2] AND NOT f[1] FOR f IN fits]) THEN 'swapped'
        WHEN list_bool_or([f[3] AND NOT f[1] FOR f IN fits]) THEN 'wrong_sign'
        WHEN NOT (abs(latitude) <= 90 AND abs(longitude) <= 180) THEN 'out_of_range'
        WHEN north IS NOT NULL THEN 'far_from_city'
        WHEN state_home IS NOT NULL THEN 'far_from_state'
        ELSE 'far_from_nation'
    END AS fault,
    CASE fault WHEN 'swapped' THEN longitude WHEN 'wrong_sign' THEN latitude ELSE north END
        AS likely_latitude,
    CASE fault WHEN 'swapped' THEN latitude WHEN 'wrong_sign' THEN -longitude ELSE east END
        AS likely_longitude
FROM judged
WHERE fault IS NOT NULL
