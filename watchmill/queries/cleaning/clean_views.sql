SELECT event_id, user_id, content_id, event_type, watch_seconds, event_timestamp
FROM view_lines
WHERE is_kept
