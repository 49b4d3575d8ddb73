SELECT
    user_id,
    (rank() OVER (PARTITION BY user_id ORDER BY created_at DESC, ticket_id))::INT AS recency_rank,
    ticket_id, issue_type, created_at
FROM clean_support
QUALIFY recency_rank <= 5
