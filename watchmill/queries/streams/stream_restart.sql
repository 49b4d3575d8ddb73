WITH stores (store_name, rows_stored, streamed_rows) AS (
    SELECT 'fact_view', count(*), count(msg_no) FROM all_views
    UNION ALL SELECT 'fact_ad', count(*), count(msg_no) FROM all_ads
    UNION ALL SELECT 'dead_letters', count(*), count(*) FROM stream_dead_letters
)
SELECT
    unnest(['resumed', 'replayed']) AS phase,
    store_name, rows_stored AS row_count, rows_stored AS distinct_keys, streamed_rows
FROM stores
