SELECT
    user_id, alert_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY alert_id DESC))::INT AS recency_rank,
    alert_type, severity, status, trigger_reason
FROM clean_users JOIN stored_alerts ON related_entity = user_id
QUALIFY recency_rank <= 5
