-- uses: poll_markers
SELECT *
FROM poll_markers
WHERE source_updated_at IS NOT NULL
ORDER BY polled_at DESC, poll_id DESC
LIMIT 1
