SELECT
    subscription_type, region, device,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT daily.user_id) AS active_users,
    count(full_date) AS active_user_days,
    coalesce(sum(daily.total_watch_seconds), 0)::DECIMAL(20, 2) AS total_watch_seconds,
    coalesce(sum(daily.session_count), 0)::BIGINT AS session_count,
    avg(completion_rate) AS avg_completion_rate,
    coalesce(sum(daily.total_watch_seconds), 0)::DOUBLE / user_count AS watch_seconds_per_user
FROM clean_users LEFT JOIN mart_engagement_daily AS daily USING (user_id)
GROUP BY subscription_type, region, device
