(SELECT
    full_date, 'history' AS kind, watch_seconds::DOUBLE AS watch_seconds,
    NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
 FROM daily_watch_time ORDER BY full_date DESC LIMIT 14)
UNION ALL
SELECT forecast_date, 'forecast', predicted_watch_seconds, lower_bound, upper_bound
FROM watch_time_forecast
