WITH viewing AS (
    SELECT
        (((coalesce(sum(watch_seconds), 0) * 100)::BIGINT + 18000) // 36000 * 0.1)::DECIMAL(20, 1)
            AS total_watch_hours,
        count(*) AS total_views,
        count(DISTINCT user_id) AS active_users,
        avg(ratio) AS completion_rate,
        (SELECT avg(day_over_day_retention_rate) FROM mart_retention) AS retention_day_over_day
    FROM described_views
),
subscribing AS (
    SELECT
        count(*) AS subscribers_total,
        count(*) FILTER (status = 'active') AS subscribers_active,
        count(*) FILTER (status IN ('cancelled', 'expired')) AS subscribers_lost
    FROM clean_subscriptions
),
advertising AS (
    SELECT
        count(*) FILTER (impression = 1) / nullif(count(*), 0) AS ad_fill_rate,
        count(*) FILTER (click = 1) / nullif(count(*) FILTER (impression = 1), 0) AS ctr,
        round(count(*) FILTER (impression = 1) * 0.002, 2)::DECIMAL(20, 2) AS estimated_revenue_usd
    FROM clean_ads
),
alerting AS (
    SELECT
        count(*) FILTER (severity = 'info') AS open_info,
        count(*) FILTER (severity = 'warning') AS open_warning,
        count(*) FILTER (severity = 'critical') AS open_critical
    FROM stored_alerts
    WHERE status = 'open'
)
SELECT *
FROM viewing POSITIONAL JOIN subscribing POSITIONAL JOIN advertising POSITIONAL JOIN alerting
