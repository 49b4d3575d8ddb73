WITH reports AS (
    SELECT
        business_key AS subscription_id,
        arg_max(status, line_no) AS last_status,
        max(line_no) AS last_line_no,
        arg_max(landed_on, line_no) AS updated_on,
        count(*) AS line_count
    FROM subscription_lines
    GROUP BY ALL
)
SELECT
    subscription_id, user_id, plan, start_date, status AS first_status, last_status AS status,
    last_line_no, updated_on, line_count
FROM clean_subscriptions JOIN reports USING (subscription_id)
