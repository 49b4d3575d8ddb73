SELECT
    time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(back) AS window_start,
    device_name,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM stream_view_facts)
GROUP BY window_start, device_name
