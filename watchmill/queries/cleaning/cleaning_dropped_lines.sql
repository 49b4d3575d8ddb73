SELECT
    source AS table_name,
    line_no,
    business_key,
    CASE WHEN business_key IS NULL THEN 'missing_key' WHEN NOT leads_key THEN 'duplicate'
         WHEN unknown_user THEN 'unknown_user' WHEN unknown_content THEN 'unknown_content'
         ELSE 'bad_time' END AS reason,
    CASE WHEN reason = 'duplicate' THEN first_line_no END AS first_line_no
FROM judged_lines
WHERE NOT is_kept
