WITH latest AS (
    SELECT DISTINCT ON (user_id) * FROM clean_subscriptions
    ORDER BY user_id, start_date DESC NULLS FIRST, subscription_id DESC
)
SELECT
    user_id,
    coalesce(seconds, 0) AS total_watch_seconds,
    coalesce(events, 0) AS session_count,
    coalesce(completion, 0) AS avg_completion_rate,
    coalesce(idle_days, max(idle_days) OVER (), 999) AS days_since_last_active,
    plan, region, device,
    (status IN ('cancelled', 'expired'))::INT AS churn
FROM latest JOIN clean_users USING (user_id) LEFT JOIN lifetime_engagement USING (user_id)
