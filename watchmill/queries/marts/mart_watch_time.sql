SELECT
    full_date, genre, device AS device_name,
    sum(watch_seconds)::DECIMAL(20, 2) AS total_watch_seconds,
    count(*) AS view_count,
    total_watch_seconds::DOUBLE / view_count AS avg_watch_seconds,
    (total_watch_seconds - lag(total_watch_seconds) OVER series)::DECIMAL(20, 2)
        AS change_vs_prev_day
FROM described_views
WHERE watch_seconds IS NOT NULL
GROUP BY full_date, genre, device
WINDOW series AS (PARTITION BY genre, device ORDER BY full_date)
