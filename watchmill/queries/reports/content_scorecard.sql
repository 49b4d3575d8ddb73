SELECT
    content_id,
    count(*) AS total_views,
    sum(watch_seconds)::DECIMAL(20, 2) AS total_watch_seconds,
    rank() OVER (ORDER BY coalesce(total_watch_seconds, 0) DESC) AS rank_by_watch_time,
    count(*) OVER () AS total_titles,
    avg(ratio) AS completion_rate
FROM described_views
GROUP BY content_id
