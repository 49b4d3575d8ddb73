SELECT
    start_date AS full_date,
    count(*) AS new_subscriptions,
    count_if(status = 'active')::BIGINT AS new_active_subscriptions,
    count_if(status = 'cancelled')::BIGINT AS new_cancelled_subscriptions,
    (sum(new_subscriptions) OVER by_day)::BIGINT AS cumulative_subscriptions,
    new_subscriptions - lag(new_subscriptions) OVER by_day AS change_vs_prev_day
FROM clean_subscriptions
WHERE start_date IS NOT NULL
GROUP BY start_date
WINDOW by_day AS (ORDER BY start_date)
