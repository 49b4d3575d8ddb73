WITH offered (turn, writer, event_id, msg_no, event_timestamp, watch_seconds) AS (
    SELECT 1, 'first_load', event_id, NULL, event_timestamp, watch_seconds FROM view_lines
    WHERE line_no IN (SELECT line_no FROM early_lines WHERE source = 'views')
    UNION ALL
    SELECT 2, 'stream', event_key, msg_no, event_timestamp, watch_seconds FROM early_messages
    WHERE source = 'views' AND first_reason IS NULL
    UNION ALL
    SELECT 3, 'refresh', event_id, NULL, event_timestamp, watch_seconds FROM clean_views
)
SELECT
    event_timestamp::DATE AS full_date,
    writer,
    count(*) AS view_count,
    coalesce(sum(watch_seconds), 0)::DECIMAL(20, 2) AS total_watch_seconds
FROM (SELECT DISTINCT ON (event_id) * FROM offered ORDER BY event_id, turn, msg_no)
GROUP BY ALL
