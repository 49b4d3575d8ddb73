WITH recent AS (
    SELECT * FROM mart_engagement_daily
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY full_date DESC) <= 30
)
SELECT
    user_id, full_date,
    (rank() OVER (PARTITION BY user_id ORDER BY full_date))::INT AS day_no,
    total_watch_seconds, session_count
FROM recent
