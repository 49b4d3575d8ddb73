SELECT
    business_key AS ticket_id,
    cell['user_id'].given AS user_id,
    coalesce(cell['issue_type'].core, 'Unknown') AS issue_type,
    cell['created_at'].as_time AS created_at
FROM judged_lines
WHERE source = 'support' AND is_kept
