SELECT
    user_id, full_date,
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    coalesce(sum(watch_seconds), 0)::DECIMAL(20, 2) AS total_watch_seconds,
    count(*) AS session_count,
    avg(coalesce(ratio, 1)) FILTER (duration_min > 0) AS completion_rate
FROM described_views
GROUP BY ALL
