WITH marts (mart_name, control, full_date) AS (
    SELECT 'mart_watch_time', view_count, full_date FROM mart_watch_time
    UNION ALL SELECT 'mart_completion_rate', sample_size, full_date FROM mart_completion_rate
    UNION ALL SELECT 'mart_retention', active_users, full_date FROM mart_retention
    UNION ALL SELECT 'mart_subscriber_growth', new_subscriptions, full_date
              FROM mart_subscriber_growth
    UNION ALL SELECT 'mart_ad_performance', ad_opportunities, full_date FROM mart_ad_performance
    UNION ALL SELECT 'mart_content_performance', total_views, NULL FROM mart_content_performance
    UNION ALL SELECT 'mart_engagement_daily', session_count, full_date FROM mart_engagement_daily
)
SELECT
    mart_name,
    count(*) AS row_count,
    sum(control)::BIGINT AS control_total,
    min(full_date) AS first_date,
    max(full_date) AS last_date
FROM marts
GROUP BY ALL
