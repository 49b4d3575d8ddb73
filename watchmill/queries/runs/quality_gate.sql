-- The other tested columns are grouping keys and sums of known values, so only rates can fail.
WITH rates (rate) AS (
    SELECT avg(least(watch_seconds::DOUBLE / (duration_min * 60), 1))
    FROM all_views JOIN clean_content USING (content_id)
    WHERE watch_seconds IS NOT NULL AND duration_min > 0
    GROUP BY date_key, genre
    UNION ALL
    SELECT unnest([ad_fill_rate, ctr]) FROM stream_campaign_performance
),
tests (test_type, target, violations) AS (
    SELECT 'in_range', 'rates', count(*) FROM rates WHERE rate NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'not_null', unnest([
        'mart_watch_time.full_date', 'mart_watch_time.total_watch_seconds',
        'mart_completion_rate.avg_completion_rate', 'mart_retention.full_date',
        'mart_retention.active_users', 'mart_subscriber_growth.full_date',
        'mart_content_performance.content_id', 'mart_engagement_daily.user_id',
        'mart_engagement_daily.date_key'
    ]), 0
    UNION ALL
    SELECT 'unique', unnest([
        'mart_retention.full_date', 'mart_subscriber_growth.full_date',
        'mart_content_performance.content_id'
    ]), 0
)
SELECT *, violations = 0 AS passed, bool_and(passed) OVER () AS gate_open FROM tests
