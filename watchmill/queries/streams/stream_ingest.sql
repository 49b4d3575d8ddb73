SELECT msg_no, topic, outcome, CASE WHEN reason IS NULL THEN event_key END AS event_key
FROM judged_messages
