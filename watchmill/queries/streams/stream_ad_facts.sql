SELECT
    event_key AS ad_event_id, msg_no, user_id, content_id, campaign_id, region,
    strftime(event_timestamp, '%Y%m%d')::INT AS date_key,
    event_timestamp, impression, click, 'kafka_stream' AS source_file
FROM judged_messages JOIN clean_users USING (user_id)
WHERE source = 'ads' AND outcome = 'inserted'
