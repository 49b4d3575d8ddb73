-- The business keys that the early deliveries (run 1) and all deliveries (run 2) give each table.
WITH kept AS (
    SELECT 1 AS run_no, source, business_key, cell FROM early_lines
    UNION ALL
    SELECT 2, source, business_key, cell FROM judged_lines WHERE is_kept
),
users AS (SELECT * FROM kept JOIN clean_users ON source = 'users' AND business_key = user_id),
days AS (
    SELECT run_no, coalesce(cell['event_timestamp'].as_time, cell['created_at'].as_time,
                            cell['start_date'].as_date) AS day
    FROM kept
)
SELECT
    run_no,
    CASE source WHEN 'users' THEN 'dim_user' WHEN 'content' THEN 'dim_content'
                WHEN 'views' THEN 'fact_view' WHEN 'ads' THEN 'fact_ad'
                WHEN 'support' THEN 'fact_support' ELSE 'fact_subscription' END AS table_name,
    business_key
FROM kept
UNION SELECT run_no, 'dim_device', device FROM users
UNION SELECT run_no, 'dim_geography', region FROM users
UNION SELECT run_no, 'dim_date', strftime(day, '%Y%m%d') FROM days WHERE day IS NOT NULL
UNION SELECT run_no, 'dim_campaign', coalesce(cell['campaign_id'].given, 'UNKNOWN')
      FROM kept WHERE source = 'ads'
