SELECT
    (row_number() OVER (ORDER BY detected_date DESC, campaign_id, metric))::INT AS rule_rank,
    'monetization_alert' AS alert_type,
    severity,
    'monetization_team' AS owner,
    campaign_id AS related_entity,
    format('{} anomaly for campaign {} on {}: {:.3f} (expected ~{:.3f})',
           metric, campaign_id, detected_date::VARCHAR,
           round_even((actual_value * 1000)::DOUBLE, 0) / 1000,
           round_even((expected_value * 1000)::DOUBLE, 0) / 1000) AS trigger_reason,
    false AS notify
FROM ad_anomalies
QUALIFY rule_rank <= 20
