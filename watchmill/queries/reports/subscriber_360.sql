WITH newest AS (
    SELECT DISTINCT ON (user_id) * FROM clean_subscriptions
    ORDER BY user_id, start_date DESC NULLS LAST, subscription_id DESC
),
support AS (
    SELECT user_id, count(*) AS tickets, max(created_at) AS latest_ticket_at
    FROM clean_support GROUP BY ALL
)
SELECT
    user_id, subscription_type, region, device, subscription_id, plan, status, start_date,
    coalesce(seconds, 0) AS total_watch_seconds,
    coalesce(events, 0) AS session_count,
    completion AS avg_completion_rate,
    last_active_date,
    idle_days AS days_since_last_active,
    coalesce(tickets, 0) AS total_tickets,
    latest_ticket_at
FROM clean_users
    LEFT JOIN newest USING (user_id)
    LEFT JOIN lifetime_engagement USING (user_id)
    LEFT JOIN support USING (user_id)
