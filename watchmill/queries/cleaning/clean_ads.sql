SELECT
    business_key AS ad_event_id,
    cell['user_id'].given AS user_id,
    cell['content_id'].given AS content_id,
    coalesce(cell['campaign_id'].given, 'UNKNOWN') AS campaign_id,
    CASE WHEN clicked = 1 THEN 1 ELSE shown END AS impression,
    clicked AS click,
    cell['event_timestamp'].as_time AS event_timestamp
FROM ad_lines
WHERE is_kept
