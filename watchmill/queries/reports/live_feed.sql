WITH events (kind, event_key, event_timestamp, user_id, content_id, detail) AS (
    SELECT 'view', event_id, event_timestamp, user_id, content_id, event_type FROM all_views
    UNION ALL
    SELECT 'ad', ad_event_id, event_timestamp, user_id, content_id,
        if(click = 1, 'click', if(impression = 1, 'impression', 'no_fill'))
    FROM all_ads
)
SELECT (row_number() OVER (ORDER BY event_timestamp DESC, kind, event_key))::INT AS feed_position, *
FROM events
QUALIFY feed_position <= 30
