SELECT device_name, count(DISTINCT user_id) AS user_count
FROM all_views
WHERE event_timestamp >= (SELECT max(event_timestamp) - INTERVAL 1 HOUR FROM all_views)
GROUP BY ALL
