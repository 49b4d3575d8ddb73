SELECT
    alert_id,
    row_number() OVER (ORDER BY alert_id DESC) AS list_position,
    alert_type, severity, status, owner, trigger_reason, related_entity, notified, triggered_at,
    count(*) OVER () AS total_matches
FROM stored_alerts
WHERE status = 'open'
QUALIFY list_position <= 50
