WITH marked AS (
    SELECT
        *,
        (content_id = lag(content_id) OVER in_order
         AND event_timestamp <= lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE
            AS starts
    FROM clean_views
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts)
        OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS session_no
    FROM marked
)
SELECT
    user_id, session_no, content_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS event_count,
    coalesce(sum(watch_seconds), 0)::DECIMAL(20, 2) AS total_watch_seconds,
    bool_or(event_type = 'complete') AS completed
FROM numbered
GROUP BY ALL
