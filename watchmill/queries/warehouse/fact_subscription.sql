SELECT
    subscription_id, user_id, strftime(start_date, '%Y%m%d')::INT AS start_date_key,
    plan, status, 'subscriptions_raw.csv' AS source_file
FROM clean_subscriptions
