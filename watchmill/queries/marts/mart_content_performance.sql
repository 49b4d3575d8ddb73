SELECT
    content_id, genre, language,
    count(*) AS total_views,
    sum(watch_seconds)::DECIMAL(20, 2) AS total_watch_seconds,
    total_watch_seconds::DOUBLE / count(watch_seconds) AS avg_watch_seconds,
    count(DISTINCT user_id) AS unique_viewers,
    count_if(event_type = 'complete')::BIGINT AS completions
FROM described_views
GROUP BY content_id, genre, language
