WITH attempts (task_id, attempt, status, has_views, has_ads) AS (
    SELECT unnest(['prepare', 'clean']), 1, 'success', false, false
    UNION ALL SELECT 'load', 1, 'retry', true, false
    UNION ALL SELECT 'load', 2, 'success', true, true
    UNION ALL SELECT unnest(['marts', 'tests', 'churn', 'anomalies', 'forecast', 'alerts']),
        1, 'success', true, true
)
SELECT
    task_id, attempt, status,
    if(has_views, (SELECT count(*) FROM clean_views), 0) AS fact_view_rows,
    if(has_ads, (SELECT count(*) FROM clean_ads), 0) AS fact_ad_rows
FROM attempts
