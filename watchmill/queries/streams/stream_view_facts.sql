SELECT
    event_key AS event_id, msg_no, user_id, content_id, device AS device_name, region,
    strftime(event_timestamp, '%Y%m%d')::INT AS date_key,
    event_timestamp, event_type, watch_seconds, 'kafka_stream' AS source_file
FROM judged_messages JOIN clean_users USING (user_id)
WHERE source = 'views' AND outcome = 'inserted'
