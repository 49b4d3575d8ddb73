SELECT
    full_date,
    full_date - min(full_date) OVER () AS day_no,
    sum(total_watch_seconds)::DECIMAL(20, 2) AS watch_seconds,
    sum(view_count)::BIGINT AS view_count
FROM mart_watch_time
GROUP BY full_date
