WITH marked AS (
    SELECT
        *,
        event_timestamp >= TIMESTAMP '2025-06-30 23:00:00' AS is_recent,
        event_timestamp >= max(event_timestamp) OVER () - INTERVAL 1 HOUR AS is_last
    FROM all_views
)
SELECT
    60 AS window_minutes,
    count(DISTINCT user_id) FILTER (is_recent) AS users_now,
    count(*) FILTER (is_recent) AS events_now,
    max(event_timestamp) AS latest_event_at,
    date_diff('microsecond', latest_event_at, TIMESTAMP '2025-07-01') / 6e7
        AS minutes_since_latest_event,
    coalesce(minutes_since_latest_event <= 60, false) AS is_live,
    count(DISTINCT user_id) FILTER (is_last) AS users_before_latest,
    count(*) FILTER (is_last) AS events_before_latest
FROM marked
