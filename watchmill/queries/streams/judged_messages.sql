-- Why each message is rejected, if it is, once all files are loaded; and what becomes of it.
WITH judged AS (
    SELECT
        *,
        CASE WHEN fault = 'malformed' THEN fault
             WHEN user_id IN (SELECT user_id FROM clean_users)
              AND content_id IN (SELECT content_id FROM clean_content)
              AND (source = 'views' OR campaign_id IN (SELECT campaign_id FROM clean_ads))
             THEN fault ELSE 'unknown_reference' END AS reason
    FROM parsed_messages
)
SELECT
    *,
    CASE WHEN reason IS NOT NULL THEN 'dead_letter'
         WHEN msg_no > min(msg_no) OVER (PARTITION BY source, event_key, reason)
           OR (source, event_key) IN (SELECT (source, business_key) FROM judged_lines WHERE is_kept)
         THEN 'duplicate' ELSE 'inserted' END AS outcome
FROM judged
