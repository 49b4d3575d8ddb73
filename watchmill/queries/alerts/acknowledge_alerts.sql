WITH accepted AS (
    SELECT DISTINCT * FROM ack_requests
    WHERE request_id IN (SELECT request_id FROM acknowledgement_outcomes WHERE outcome = 'accepted')
)
SELECT
    alert_id, alert_type, severity,
    if(request_id IS NULL, status, 'acknowledged') AS status,
    coalesce(actor, owner) AS owner,
    if(request_id IS NULL, audit_log, list_append(audit_log, {
        event: 'acknowledged', event_at: requested_at, detail: NULL::VARCHAR,
        channel: NULL::VARCHAR, actor: actor, actor_role: actor_role, note: note
    })) AS audit_log,
    request_id AS accepted_request_id
FROM stored_alerts LEFT JOIN accepted USING (alert_id)
