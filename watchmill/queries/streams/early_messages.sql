-- The messages with the reason, if any, to reject them when only the early files are loaded.
SELECT
    *,
    CASE WHEN fault = 'malformed' THEN fault
         WHEN user_id IN (SELECT business_key FROM early_lines WHERE source = 'users')
          AND content_id IN (SELECT business_key FROM early_lines WHERE source = 'content')
          AND (source = 'views' OR campaign_id IN (
              SELECT coalesce(cell['campaign_id'].given, 'UNKNOWN')
              FROM early_lines WHERE source = 'ads'))
         THEN fault ELSE 'unknown_reference' END AS first_reason
FROM judged_messages
