SELECT table_name, row_count FROM warehouse_full_load
WHERE table_name NOT IN ('fact_view', 'fact_ad', 'dim_date')
UNION ALL SELECT 'dim_date', count(*) FROM stream_date_dimension
UNION ALL SELECT store_name, row_count FROM stream_restart WHERE phase = 'resumed'
