SELECT
    list_scope,
    content_id,
    (row_number() OVER (
        PARTITION BY list_scope, if(list_scope = 'genre', genre, '')
        ORDER BY total_watch_seconds DESC NULLS LAST, content_id
    ))::INT AS list_position,
    genre, language, total_views, total_watch_seconds, unique_viewers, completions
FROM (SELECT *, unnest(['all', 'genre']) AS list_scope FROM mart_content_performance)
QUALIFY list_position <= 20
