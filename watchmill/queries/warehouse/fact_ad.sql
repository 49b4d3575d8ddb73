SELECT
    ad_event_id, user_id, content_id, campaign_id, region,
    strftime(event_timestamp, '%Y%m%d')::INT AS date_key,
    event_timestamp, impression, click, 'ads_raw.csv' AS source_file
FROM clean_ads JOIN clean_users USING (user_id)
