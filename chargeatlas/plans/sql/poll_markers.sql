SELECT poll_id, polled_at, try_cast(regexp_extract(
    CASE WHEN json_valid(json_text) THEN json_text ->> '$.last_updated' END,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
) AS TIMESTAMPTZ) AS source_updated_at
FROM feed_polls
