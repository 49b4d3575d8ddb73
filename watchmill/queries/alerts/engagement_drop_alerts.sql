SELECT
    (row_number() OVER (ORDER BY detected_date DESC))::INT AS rule_rank,
    'content_alert' AS alert_type,
    severity,
    'content_team' AS owner,
    detected_date::VARCHAR AS related_entity,
    format('Watch time dropped to {:.0f}s on {} (expected ~{:.0f}s)',
           actual_value::DOUBLE, related_entity, expected_value::DOUBLE) AS trigger_reason,
    severity = 'critical' AS notify
FROM engagement_drops
QUALIFY rule_rank <= 20
