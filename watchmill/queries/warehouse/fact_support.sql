SELECT
    ticket_id, user_id, strftime(created_at, '%Y%m%d')::INT AS date_key,
    created_at, issue_type, 'support_raw.csv' AS source_file
FROM clean_support
