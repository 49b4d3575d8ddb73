-- The cleaned views with their day, user, title, and the share of the title that they cover.
SELECT
    *,
    event_timestamp::DATE AS full_date,
    CASE WHEN duration_min > 0 AND watch_seconds IS NOT NULL
         THEN least(watch_seconds::DOUBLE / (duration_min * 60), 1) END AS ratio
FROM clean_views JOIN clean_users USING (user_id) JOIN clean_content USING (content_id)
