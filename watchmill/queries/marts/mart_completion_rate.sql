SELECT
    full_date, genre,
    avg(ratio) AS avg_completion_rate,
    count(*) AS sample_size,
    avg(ratio) - lag(avg(ratio)) OVER (PARTITION BY genre ORDER BY full_date) AS change_vs_prev_day
FROM described_views
WHERE ratio IS NOT NULL
GROUP BY full_date, genre
