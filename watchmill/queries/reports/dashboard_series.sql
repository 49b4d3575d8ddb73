SELECT
    'watch_time_trend' AS series, (rank() OVER (ORDER BY full_date))::INT AS point_no,
    full_date::VARCHAR AS label, watch_seconds, view_count,
    NULL::BIGINT AS new_subscriptions, NULL::BIGINT AS cumulative_subscriptions
FROM (SELECT * FROM daily_watch_time ORDER BY full_date DESC LIMIT 30)
UNION ALL
SELECT
    'subscriber_growth', (rank() OVER (ORDER BY full_date))::INT,
    full_date::VARCHAR, NULL, NULL, new_subscriptions, cumulative_subscriptions
FROM (SELECT * FROM mart_subscriber_growth ORDER BY full_date DESC LIMIT 30)
UNION ALL
SELECT
    'watch_time_by_genre',
    (rank() OVER (ORDER BY sum(total_watch_seconds) DESC, genre))::INT AS place,
    genre, sum(total_watch_seconds)::DECIMAL(20, 2), NULL, NULL, NULL
FROM mart_watch_time
GROUP BY genre
QUALIFY place <= 8
