WITH viewing AS (
    SELECT
        count(*) AS volume,
        coalesce(100 * avg((watch_seconds IS NULL)::INT), 0) AS null_percent,
        date_diff('microsecond', max(event_timestamp), TIMESTAMP '2025-07-01') / 36e8 AS age
    FROM all_views
),
faults (check_name, found) AS (
    SELECT 'duplicate_events', count(*) - count(DISTINCT event_id) FROM all_views
    UNION ALL SELECT 'duplicate_users', count(*) - count(DISTINCT user_id) FROM clean_users
    UNION ALL SELECT 'orphan_views', count(*) FROM all_views ANTI JOIN clean_users USING (user_id)
    UNION ALL SELECT 'orphan_ads', count(*) FROM all_ads ANTI JOIN clean_ads USING (campaign_id)
    UNION ALL SELECT 'watch_range', count(*) FROM all_views
              WHERE watch_seconds NOT BETWEEN 0 AND 21600
    UNION ALL SELECT 'click_rule', count(*) FROM all_ads WHERE click > coalesce(impression, 0)
    UNION ALL SELECT 'run_failures', count(*) FROM run_log
              WHERE status = 'failed' AND logged_at > TIMESTAMP '2025-06-30'
    UNION ALL SELECT 'dead_letters', count(*) FROM stream_dead_letters
),
checks (check_name, measured, status) AS (
    SELECT 'view_volume', volume::DOUBLE, if(volume >= 1000, 'pass', 'fail') FROM viewing
    UNION ALL
    SELECT 'watch_null_pct', round(null_percent, 2), if(null_percent < 10, 'pass', 'warn')
    FROM viewing
    UNION ALL
    SELECT 'freshness_hours', round(age, 1), if(age <= 24, 'pass', 'warn') FROM viewing
    UNION ALL
    SELECT check_name, found, if(found = 0, 'pass', if(check_name = 'dead_letters', 'warn', 'fail'))
    FROM faults
)
SELECT
    *,
    CASE WHEN bool_or(status = 'fail') OVER () THEN 'fail'
         WHEN bool_or(status = 'warn') OVER () THEN 'warn' ELSE 'pass' END AS overall_status
FROM checks
