SELECT msg_no, topic, reason, payload FROM judged_messages WHERE reason IS NOT NULL
