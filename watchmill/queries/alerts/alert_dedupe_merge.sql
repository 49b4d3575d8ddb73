SELECT
    alert_id, alert_type, related_entity, trigger_reason, severity, status, triggered_at,
    count(*) OVER same - 1 AS suppressed_count,
    max(triggered_at) OVER same AS last_triggered_at
FROM stored_alerts
WINDOW same AS (PARTITION BY alert_type, related_entity, trigger_reason)
QUALIFY alert_id = min(alert_id) OVER same
