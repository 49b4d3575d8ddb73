SELECT
    title.* EXCLUDE (avg_watch_seconds),
    completions / title.total_views AS completion_share,
    completion_rate,
    (SELECT avg(ratio) FROM described_views WHERE genre = title.genre) AS genre_completion_rate,
    (SELECT count(*) FROM content_surges WHERE content_id = title.content_id) AS surge_days,
    (SELECT max(detected_date) FROM content_surges WHERE content_id = title.content_id)
        AS last_surge_date
FROM mart_content_performance AS title JOIN content_scorecard USING (content_id)
