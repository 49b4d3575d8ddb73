SELECT
    event_id, user_id, content_id, device AS device_name, region,
    strftime(event_timestamp, '%Y%m%d')::INT AS date_key,
    event_timestamp, event_type, watch_seconds, 'views_raw.csv' AS source_file
FROM clean_views JOIN clean_users USING (user_id)
