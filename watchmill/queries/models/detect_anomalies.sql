SELECT
    'engagement_drops' AS detector, 'all' AS entity, metric, detected_date,
    actual_value::DOUBLE AS actual_value, expected_value::DOUBLE AS expected_value,
    z_score, severity AS label
FROM engagement_drops
UNION ALL
SELECT
    'ad_anomalies', campaign_id, metric, detected_date, actual_value, expected_value,
    z_score, severity
FROM ad_anomalies
UNION ALL
SELECT
    'content_surges', content_id, 'view_count', detected_date, view_count, expected_views,
    z_score, trend_type
FROM content_surges
