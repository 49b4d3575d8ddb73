WITH recent AS (
    SELECT
        content_id, full_date,
        count(*) AS view_count,
        coalesce(sum(watch_seconds), 0)::DECIMAL(20, 2) AS watch_seconds
    FROM described_views
    GROUP BY content_id, full_date
    QUALIFY rank() OVER (PARTITION BY content_id ORDER BY full_date DESC) <= 30
)
SELECT
    content_id, full_date,
    (rank() OVER (PARTITION BY content_id ORDER BY full_date))::INT AS day_no,
    view_count, watch_seconds
FROM recent
