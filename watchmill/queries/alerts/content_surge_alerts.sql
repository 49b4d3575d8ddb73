SELECT
    (row_number() OVER (ORDER BY detected_date DESC, content_id))::INT AS rule_rank,
    'editorial_notification' AS alert_type,
    'info' AS severity,
    'editorial_team' AS owner,
    content_id AS related_entity,
    format('Content {} saw a view surge on {}: {} views (expected ~{:.0f})',
           content_id, detected_date::VARCHAR, view_count, expected_views::DOUBLE)
        AS trigger_reason,
    false AS notify
FROM content_surges
QUALIFY rule_rank <= 20
