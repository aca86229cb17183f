-- uses: poll_markers
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY polled_at, poll_id) AS turn FROM poll_markers
),
replay (turn, last_loaded_at) AS (
    SELECT 1::BIGINT, NULL::TIMESTAMPTZ
    UNION ALL
    SELECT
        turn + 1,
        if(source_updated_at > ifnull(last_loaded_at, '-infinity'), polled_at, last_loaded_at)
    FROM replay
    JOIN numbered USING (turn)
)
SELECT poll_id, polled_at, source_updated_at, last_loaded_at, CASE
    WHEN source_updated_at IS NULL THEN 'error'
    WHEN source_updated_at <= last_loaded_at THEN 'skip'
    ELSE 'load'
END AS decision
FROM numbered
JOIN replay USING (turn)
