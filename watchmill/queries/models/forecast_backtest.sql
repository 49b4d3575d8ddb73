SELECT
    origin_date, horizon, forecast_date,
    watch_seconds AS actual_watch_seconds,
    predicted AS predicted_watch_seconds,
    predicted - band AS lower_bound,
    predicted + band AS upper_bound,
    abs(watch_seconds - predicted) AS absolute_error
FROM fitted_lines JOIN daily_watch_time ON full_date = forecast_date
WHERE days >= 14
