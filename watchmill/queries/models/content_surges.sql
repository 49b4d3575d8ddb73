SELECT
    entity AS content_id, detected_date,
    value::BIGINT AS view_count,
    expected::DECIMAL(20, 2) AS expected_views,
    round(z, 4) AS z_score,
    'surge' AS trend_type
FROM rolling_z_scores
WHERE metric = 'view_count' AND severity IS NOT NULL AND z > 0
