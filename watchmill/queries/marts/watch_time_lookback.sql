WITH counted AS (
    SELECT user_id, content_id, watch_seconds, event_timestamp FROM view_lines
    WHERE line_no IN (SELECT line_no FROM early_lines WHERE source = 'views')
        AND event_timestamp < DATE '2025-05-29'
    UNION ALL
    SELECT user_id, content_id, watch_seconds, event_timestamp FROM clean_views
    WHERE event_timestamp >= DATE '2025-05-29'
)
SELECT
    event_timestamp::DATE AS full_date, genre, device AS device_name,
    sum(watch_seconds)::DECIMAL(20, 2) AS total_watch_seconds,
    count(*) AS view_count,
    total_watch_seconds::DOUBLE / view_count AS avg_watch_seconds,
    (total_watch_seconds - lag(total_watch_seconds) OVER series)::DECIMAL(20, 2)
        AS change_vs_prev_day,
    full_date >= DATE '2025-05-29' AS recomputed
FROM counted JOIN clean_users USING (user_id) JOIN clean_content USING (content_id)
WHERE watch_seconds IS NOT NULL
GROUP BY full_date, genre, device
WINDOW series AS (PARTITION BY genre, device ORDER BY full_date)
