SELECT
    user_id,
    sum(total_watch_seconds)::DECIMAL(20, 2) AS seconds,
    sum(session_count)::BIGINT AS events,
    avg(completion_rate) AS completion,
    max(full_date) AS last_active_date,
    (max(last_active_date) OVER () - last_active_date)::INT AS idle_days
FROM mart_engagement_daily
GROUP BY user_id
