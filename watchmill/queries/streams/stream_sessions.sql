WITH marked AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS previous
    FROM stream_view_facts
),
numbered AS (
    SELECT *, count(*) FILTER (event_timestamp > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_timestamp) AS breaks
    FROM marked
)
SELECT
    user_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS event_count,
    count(DISTINCT content_id) AS title_count,
    coalesce(sum(watch_seconds), 0)::DECIMAL(20, 2) AS total_watch_seconds
FROM numbered
GROUP BY user_id, breaks
