"""Linear trend forecasts of total daily watch time.

``days`` is the output of ``marts.daily_watch_time``, with one row per day, so the unpartitioned
windows here scale with the number of dates rather than the number of users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import literal
from watchmill.toolkit.frames import union_all

MODEL_VERSION = "watch_time_linreg_v1"
HORIZON_DAYS = 7
HISTORY_DAYS = 14
MIN_BACKTEST_DAYS = 14


def to_daily_points(days: DataFrame) -> DataFrame:
    """Return ``x`` (days since the first date) and ``y`` (watch time) for each observed day."""
    return days.selectExpr(
        "full_date",
        "watch_seconds",
        "datediff(full_date, min(full_date) OVER ()) AS x",
        "double(watch_seconds) AS y",
    )


def linear_forecast(days: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast from a least-squares trend, with bounds of one residual standard deviation."""
    with_slope = to_daily_points(days).selectExpr(
        "*", "coalesce(regr_slope(y, x) OVER (), 0) AS slope"
    )
    model = with_slope.selectExpr(
        "max(full_date) AS origin_date",
        "max(x) AS x",
        "max(slope) AS slope",
        "avg(y - slope * x) AS intercept",
        "stddev_pop(y - slope * x) AS band",
    )
    return _extrapolate(
        model.filter("origin_date IS NOT NULL"), horizon_days
    ).selectExpr(
        "forecast_date",
        "round(predicted, 2) AS predicted_watch_seconds",
        "round(predicted - band, 2) AS lower_bound",
        "round(predicted + band, 2) AS upper_bound",
        f"{literal(MODEL_VERSION)} AS model_version",
    )


def backtest(
    days: DataFrame, horizon_days: int = HORIZON_DAYS, min_days: int = MIN_BACKTEST_DAYS
) -> DataFrame:
    """Run a rolling-origin backtest, comparing each past day's forecast with the actuals.

    A single expanding window fits the model at every origin, which avoids a self-join to refit.
    """
    points = to_daily_points(days)
    expanding_window = "OVER (ORDER BY full_date ROWS UNBOUNDED PRECEDING)"
    moments = points.selectExpr(
        "full_date AS origin_date",
        "x",
        f"count(*) {expanding_window} AS days",
        f"regr_slope(y, x) {expanding_window} AS slope",
        f"regr_intercept(y, x) {expanding_window} AS intercept",
        f"var_pop(y) {expanding_window} AS variance",
        f"covar_pop(y, x) {expanding_window} AS covariance",
    )
    models = moments.filter(f"days >= {max(min_days, 2)}").selectExpr(
        "*", "sqrt(greatest(variance - slope * covariance, 0)) AS band"
    )
    actuals = points.selectExpr("full_date AS forecast_date", "watch_seconds", "y")
    return (
        _extrapolate(models, horizon_days)
        .join(actuals, "forecast_date")
        .selectExpr(
            "origin_date",
            "horizon",
            "forecast_date",
            "watch_seconds AS actual_watch_seconds",
            "predicted AS predicted_watch_seconds",
            "predicted - band AS lower_bound",
            "predicted + band AS upper_bound",
            "abs(y - predicted) AS absolute_error",
        )
    )


def union_with_history(
    days: DataFrame, forecast: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Union the most recent observed days with the forecast, labelling each row by ``kind``."""
    recent = days.orderBy(F.desc("full_date")).limit(history_days)
    history = recent.selectExpr(
        "full_date", "'history' AS kind", "double(watch_seconds) AS watch_seconds"
    )
    predictions = forecast.selectExpr(
        "forecast_date AS full_date",
        "'forecast' AS kind",
        "predicted_watch_seconds AS watch_seconds",
        "lower_bound",
        "upper_bound",
    )
    return union_all([history, predictions])


def _extrapolate(models: DataFrame, horizon_days: int) -> DataFrame:
    """Predict the ``horizon_days`` days after each linear model's origin date."""
    return models.selectExpr(
        "*", f"explode(sequence(1, {horizon_days}, 1)) AS horizon"
    ).selectExpr(
        "origin_date",
        "horizon",
        "date_add(origin_date, horizon) AS forecast_date",
        "intercept + slope * (x + horizon) AS predicted",
        "band",
    )
