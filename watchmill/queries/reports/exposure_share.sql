WITH faceted AS (
    SELECT
        date_trunc('month', full_date)::DATE AS month_start,
        content_id,
        unnest(['genre', 'language', 'release']) AS facet,
        unnest([genre, language, CASE WHEN release_date IS NULL THEN 'unknown'
                                      WHEN full_date <= release_date + 30 THEN 'new'
                                      ELSE 'catalogue' END]) AS facet_value
    FROM described_views
),
titles AS (SELECT *, count(*) AS title_views FROM faceted GROUP BY ALL)
SELECT
    month_start, facet, facet_value,
    sum(title_views)::BIGINT AS view_count,
    count(*) AS title_count,
    view_count / sum(view_count) OVER (PARTITION BY month_start, facet) AS view_share,
    max(title_views) / view_count AS top_title_share
FROM titles
GROUP BY month_start, facet, facet_value
