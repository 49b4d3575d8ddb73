SELECT
    detected_date, metric,
    value::DECIMAL(20, 2) AS actual_value,
    expected::DECIMAL(20, 2) AS expected_value,
    round(z, 4) AS z_score,
    severity
FROM rolling_z_scores
WHERE metric = 'total_watch_seconds' AND severity IS NOT NULL AND z < 0
