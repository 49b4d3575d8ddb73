WITH hours AS (
    SELECT
        topic,
        date_trunc('hour', received_at) AS hour_start,
        count(*) AS message_count,
        count(reason) AS dead_letter_count
    FROM judged_messages
    GROUP BY ALL
),
earlier AS (
    SELECT topic, hour_start + to_days(days) AS hour_start, sum(message_count) AS messages
    FROM (SELECT *, unnest(range(1, 8)) AS days FROM hours)
    GROUP BY ALL
)
SELECT
    hours.*,
    CASE WHEN hour_start - INTERVAL 7 DAY >= min(hour_start) OVER (PARTITION BY topic)
         THEN coalesce(messages, 0) / 7 END AS baseline_count,
    message_count / nullif(baseline_count, 0) AS volume_ratio
FROM hours LEFT JOIN earlier USING (topic, hour_start)
