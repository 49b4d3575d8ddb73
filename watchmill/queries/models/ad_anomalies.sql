SELECT
    entity AS campaign_id, metric, detected_date,
    value::DECIMAL(8, 4) AS actual_value,
    expected::DECIMAL(8, 4) AS expected_value,
    round(z, 4) AS z_score,
    severity
FROM rolling_z_scores
WHERE metric IN ('ctr', 'ad_fill_rate') AND severity IS NOT NULL
