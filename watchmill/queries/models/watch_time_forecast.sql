SELECT
    forecast_date,
    round(predicted, 2) AS predicted_watch_seconds,
    round(predicted - band, 2) AS lower_bound,
    round(predicted + band, 2) AS upper_bound,
    'watch_time_linreg_v1' AS model_version
FROM fitted_lines
QUALIFY origin_date = max(origin_date) OVER ()
