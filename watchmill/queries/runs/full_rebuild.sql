SELECT 'silver' AS layer, table_name, clean_rows AS row_count FROM bronze_to_silver
UNION ALL SELECT 'warehouse', table_name, row_count FROM warehouse_full_load
UNION ALL SELECT 'marts', mart_name, row_count FROM marts_build
UNION ALL SELECT 'models', 'churn_risk_scores', count(*) FROM churn_features
UNION ALL SELECT 'models', 'engagement_drops', count(*) FROM engagement_drops
UNION ALL SELECT 'models', 'ad_anomalies', count(*) FROM ad_anomalies
UNION ALL SELECT 'models', 'content_surges', count(*) FROM content_surges
UNION ALL SELECT 'models', 'watch_time_forecast', count(*) FROM watch_time_forecast
UNION ALL SELECT 'alerts', 'alerts',
    (SELECT count(*) FROM engagement_drop_alerts)
    + (SELECT count(*) FROM ad_anomaly_alerts)
    + (SELECT count(*) FROM content_surge_alerts)
