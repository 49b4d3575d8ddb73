WITH stored AS (
    SELECT source, business_key FROM early_lines
    UNION SELECT source, business_key FROM judged_lines WHERE is_kept
    UNION SELECT source, event_key FROM early_messages WHERE first_reason IS NULL
)
SELECT
    msg_no, topic, first_reason,
    CASE WHEN reason IS NOT NULL THEN 'dead_letter'
         WHEN msg_no > min(msg_no) OVER (PARTITION BY source, event_key, reason)
           OR (source, event_key) IN (SELECT (source, business_key) FROM stored)
         THEN 'duplicate' ELSE 'inserted' END AS outcome,
    reason AS final_reason
FROM early_messages
WHERE first_reason IS NOT NULL
