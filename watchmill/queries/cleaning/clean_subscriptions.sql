SELECT business_key AS subscription_id, cell['user_id'].given AS user_id, plan, status, start_date
FROM subscription_lines
WHERE is_kept
