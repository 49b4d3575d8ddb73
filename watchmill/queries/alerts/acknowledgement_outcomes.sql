WITH checked AS (
    SELECT DISTINCT
        request_id, alert_id, actor, requested_at,
        CASE WHEN actor_role NOT IN ('admin', 'analyst') THEN 'forbidden'
             WHEN alert_id < 1 OR length(note) > 500 THEN 'invalid'
             WHEN status IS NULL THEN 'unknown_alert'
             WHEN status != 'open' THEN 'not_open' END AS refusal
    FROM ack_requests LEFT JOIN stored_alerts USING (alert_id)
)
SELECT
    request_id, alert_id, actor,
    CASE WHEN refusal IS NOT NULL THEN refusal
         WHEN row_number() OVER in_turn = 1 THEN 'accepted' ELSE 'not_open' END AS outcome
FROM checked
WINDOW in_turn AS (PARTITION BY alert_id, refusal ORDER BY requested_at, request_id)
