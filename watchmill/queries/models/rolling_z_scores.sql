-- Every monitored daily value that has a full, varying baseline of seven rows, with its z-score.
WITH series (entity, metric, full_date, value) AS (
    SELECT 'all', 'total_watch_seconds', full_date, watch_seconds::DECIMAL(24, 4)
    FROM daily_watch_time
    UNION ALL
    SELECT campaign_id, 'ctr', full_date, ctr::DECIMAL(24, 4) FROM mart_ad_performance
    UNION ALL
    SELECT campaign_id, 'ad_fill_rate', full_date, ad_fill_rate::DECIMAL(24, 4)
    FROM mart_ad_performance
    UNION ALL
    SELECT content_id, 'view_count', full_date, count(*) FROM described_views GROUP BY ALL
),
compared AS (
    SELECT *, list(value::DOUBLE) OVER (
        PARTITION BY entity, metric ORDER BY full_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM series
)
SELECT
    entity, metric, full_date AS detected_date, value,
    list_avg(baseline) AS expected,
    (value - expected) / list_stddev_samp(baseline) AS z,
    CASE WHEN abs(z) > 3 + 1e-9 THEN 'critical'
         WHEN abs(z) > 2 + 1e-9 THEN 'warning' END AS severity
FROM compared
WHERE list_count(baseline) = 7 AND list_min(baseline) < list_max(baseline)
