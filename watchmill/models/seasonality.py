"""Forecasting and anomaly detection for daily series with level, trend and weekly seasonality.

The model is a least-squares trend with one intercept per weekday, excluding outliers such as
outages and surges. It has a closed-form solution, so window functions can fit millions of series
at once, and each window partition holds at most one row per day.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from watchmill.functions.sql import literal
from watchmill.models.forecasting import HORIZON_DAYS
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.scratch import materialize

MODEL_VERSION = "watch_time_weekly_v1"
MIN_SERIES_DAYS = 21
WARNING_Z = 3
CRITICAL_Z = 4
# In units of median absolute deviation (MAD); about four standard deviations.
MAX_INLIER_DEVIATIONS = 6
DAYS_PER_TASK = 200_000


def fit_weekly_trend(
    series: DataFrame, series_key: Sequence[str] = (), min_days: int = 1
) -> DataFrame:
    """Fit ``value`` over ``full_date`` for each series with at least ``min_days`` rows.

    Adds ``fitted``, which is ``trend`` plus the weekday effect, estimated only from inliers
    (``is_ordinary``).
    """
    series_window = _over_clause(*series_key)
    season_window = _over_clause(*series_key, "season")
    if series_key:
        series = _repartition_by_series(series, series_key)
    df = _with_seasons(series, series_key, min_days)
    return _fit_least_squares(
        _flag_inliers(df, series_window, season_window), series_window, season_window
    )


def seasonal_forecast(
    days: DataFrame, horizon_days: int = HORIZON_DAYS, coverage: float = 0.95
) -> DataFrame:
    """Forecast daily watch time with a prediction interval at the given ``coverage``.

    The interval covers estimation error and residual noise. Noise is estimated from all days,
    including outages, since they may recur. Series too short to estimate it get null bounds.
    """
    # Extrapolate each forecast date from the latest observation in the same season.
    forecast_steps = (
        fit_weekly_trend(days.selectExpr("full_date", "double(watch_seconds) AS value"))
        .selectExpr(
            "*",
            "sum(residual * residual) OVER () AS squares",
            "days - terms AS freedom",
        )
        .filter("IF(season IS NULL, x = 0, visit = 1)")
        .selectExpr("*", f"explode(sequence(1 - x, {horizon_days:d} - x, 1)) AS step")
        .filter("season IS NULL OR weekday(date_add(full_date, step)) = season")
    )
    variance = f"try_divide(squares, freedom) * (1 + {_leverage('dx + step')})"
    margin = f"{_t_critical_value(NormalDist().inv_cdf((1 + coverage) / 2))} * sqrt({variance})"
    return forecast_steps.selectExpr(
        "*",
        "fitted + slope * step AS predicted",
        f"IF(freedom >= 3, {margin}, NULL) AS margin",
    ).selectExpr(
        "date_add(full_date, step) AS forecast_date",
        "x + step AS horizon",
        "round(trend - slope * x, 2) AS level",
        "round(slope, 2) AS trend_per_day",
        "round(fitted - trend, 2) AS weekday_effect",
        "round(predicted, 2) AS predicted_watch_seconds",
        "round(predicted - margin, 2) AS lower_bound",
        "round(predicted + margin, 2) AS upper_bound",
        f"{coverage}D AS coverage",
        f"{literal(MODEL_VERSION)} AS model_version",
    )


def build_monitored_series(title_days: DataFrame, ad_mart: DataFrame) -> DataFrame:
    """Return total watch time, views per title, and CTR and fill rate per campaign in long format.

    ``trials`` is a rate's denominator, and null for other metrics. Missing days between a series'
    first and last date are zero-filled for watch time and views, but not for rates.
    """
    watch_time = (
        title_days.groupBy("full_date")
        .sum("watch_seconds")
        .toDF("full_date", "seconds")
    )
    rates_expr = """stack(2, 'ctr', ctr, impressions, 'ad_fill_rate', ad_fill_rate, ad_opportunities)
        AS (metric, value, trials)"""
    additive_series = [
        watch_time.selectExpr(
            "'watch_time' AS series",
            "'all' AS entity",
            "'total_watch_seconds' AS metric",
            "full_date",
            "double(seconds) AS value",
        ),
        title_days.selectExpr(
            "'title' AS series",
            "content_id AS entity",
            "'view_count' AS metric",
            "full_date",
            "double(view_count) AS value",
        ),
    ]
    next_date = (
        "lead(full_date) OVER (PARTITION BY series, entity, metric ORDER BY full_date)"
    )
    zero_filled = (
        union_all(additive_series)
        .filter("value IS NOT NULL")
        .selectExpr(
            "*", f"coalesce(datediff({next_date}, full_date) - 1, 0) AS empty_days"
        )
        .selectExpr(
            "* EXCEPT (empty_days)", "explode(sequence(0, empty_days)) AS later"
        )
        .selectExpr(
            "* EXCEPT (full_date, value, later)",
            "full_date + later AS full_date",
            "IF(later = 0, value, 0) AS value",
        )
    )
    campaigns = ad_mart.selectExpr(
        "'ad' AS series", "campaign_id AS entity", "full_date", rates_expr
    )
    return union_all([zero_filled, campaigns.filter("value IS NOT NULL")])


def detect_seasonal_anomalies(
    series: DataFrame, min_days: int = MIN_SERIES_DAYS
) -> DataFrame:
    """Detect anomalous days in ``build_monitored_series`` output using studentised residuals.

    The variance is floored at the sampling variance of a count or rate, so a title going from one
    view to three is not flagged. Thresholds widen for short series, whose variance estimate is
    less certain, so that all series have the same false positive rate.
    """
    midpoint = "greatest((value + expected) / 2, 0)"
    sampling_variance = f"""
        CASE series WHEN 'title' THEN {midpoint}
                    WHEN 'ad' THEN {midpoint} * (1 - {midpoint}) / trials ELSE 1 END
    """
    # Use the leave-one-out (LOO) residual and variance for days included in the fit.
    loo_residual = "IF(is_ordinary, try_divide(residual, 1 - leverage), residual)"
    loo_variance = """
        IF(is_ordinary, try_divide(squares - residual * miss, (freedom - 1) * (1 - leverage)),
           try_divide(squares * (1 + leverage), freedom))
    """
    series_key = ("series", "entity", "metric")
    return (
        fit_weekly_trend(series, series_key, min_days)
        .selectExpr(
            "*",
            f"sum(IF(is_ordinary, residual * residual, 0)) {_over_clause(*series_key)} AS squares",
            f"count_if(is_ordinary) {_over_clause(*series_key)} - terms AS freedom",
            f"{_leverage('dx')} AS leverage",
        )
        .selectExpr(
            "*", f"{loo_residual} AS miss", f"value - {loo_residual} AS expected"
        )
        .selectExpr(
            "*",
            f"miss / sqrt(greatest({loo_variance}, {sampling_variance}, 1e-12)) AS z",
        )
        .filter(f"abs(z) > {_t_critical_value(WARNING_Z)}")
        .selectExpr(
            "series",
            "entity",
            "metric",
            "full_date AS detected_date",
            "value AS actual_value",
            "round(expected, 4) AS expected_value",
            "round(trend, 4) AS trend",
            "round(fitted - trend, 4) AS weekday_effect",
            "round(z, 4) AS z_score",
            "IF(z > 0, 'surge', 'drop') AS direction",
            f"IF(abs(z) > {_t_critical_value(CRITICAL_Z)}, 'critical', 'warning') AS severity",
        )
    )


def _over_clause(*key: str) -> str:
    return f"OVER (PARTITION BY {', '.join(key)})" if key else "OVER ()"


def _repartition_by_series(series: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Repartition by series key, targeting at most about ``DAYS_PER_TASK`` rows per partition.

    Spark would size partitions by shuffle bytes. A row takes about ten bytes in the shuffle, but
    hundreds in each of the fit's sorts, which all run in the same task.
    """
    materialized = materialize(series)
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    return materialized.repartition(
        max(materialized.count() // DAYS_PER_TASK + 1, parallelism), *series_key
    )


def _with_seasons(
    series: DataFrame, series_key: Sequence[str], min_days: int
) -> DataFrame:
    """Add ``x`` (the day offset from the series' last date) and ``season`` (the weekday).

    A series with fewer than two observations of any weekday gets a single null season.
    """
    series_window = _over_clause(*series_key)
    weekday_key = ", ".join([*series_key, "weekday"])
    return (
        series.selectExpr(
            "*",
            f"datediff(full_date, max(full_date) {series_window}) AS x",
            f"count(*) {series_window} AS days",
            "weekday(full_date) AS weekday",
        )
        .filter(f"days >= {min_days:d}")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {weekday_key} ORDER BY x DESC) AS visit",
        )
        .selectExpr(
            "*", f"IF(count_if(visit = 2) {series_window} = 7, weekday, NULL) AS season"
        )
    )


def _flag_inliers(days: DataFrame, series_window: str, season_window: str) -> DataFrame:
    """Add the ``is_ordinary`` inlier flag, using MAD so that outliers cannot mask each other."""
    season_median = (
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY detrended) {season_window}"
    )
    mad = f"coalesce(median(IF(distance > 0, distance, NULL)) {series_window}, 0)"
    return (
        days.selectExpr(
            "*",
            f"value - x * coalesce(regr_slope(value, x) {series_window}, 0) AS detrended",
        )
        .selectExpr("*", f"abs(detrended - {season_median}) AS distance")
        .selectExpr(
            "* EXCEPT (detrended, distance)",
            f"distance <= {MAX_INLIER_DEVIATIONS} * {mad} AS is_ordinary",
        )
    )


def _fit_least_squares(
    days: DataFrame, series_window: str, season_window: str
) -> DataFrame:
    """Fit a shared slope and one intercept per season by demeaning within each season."""

    def aggregate_inliers(aggregate: str, value: str, window: str) -> str:
        return f"{aggregate}(IF(is_ordinary, {value}, NULL)) {window}"

    return (
        days.selectExpr(
            "*",
            "IF(season IS NULL, 2, 8) AS terms",
            f"count_if(is_ordinary) {season_window} AS season_days",
            f"x - {aggregate_inliers('avg', 'x', season_window)} AS dx",
            f"value - {aggregate_inliers('avg', 'value', season_window)} AS dy",
        )
        .selectExpr(
            "*",
            f"{aggregate_inliers('sum', 'dx * dx', series_window)} AS x_squares",
            f"{aggregate_inliers('sum', 'dx * dy', series_window)} AS products",
            f"{aggregate_inliers('sum', 'x / season_days', series_window)} / (terms - 1) AS middle_x",
            f"{aggregate_inliers('sum', 'value / season_days', series_window)} / (terms - 1) AS middle_value",
        )
        .selectExpr("*", "coalesce(try_divide(products, x_squares), 0) AS slope")
        .selectExpr(
            "* EXCEPT (products, middle_x, middle_value)",
            "dy - slope * dx AS residual",
            "value - dy + slope * dx AS fitted",
            "middle_value + slope * (x - middle_x) AS trend",
        )
    )


def _leverage(dx: str) -> str:
    """Return SQL for leverage (fit variance / noise variance) ``dx`` days from the season mean."""
    return f"(1 / season_days + try_divide(pow({dx}, 2), x_squares))"


def _t_critical_value(z: float, dof_expr: str = "freedom") -> str:
    """Return SQL for the Student's t critical value with the same tail probability as normal ``z``.

    Uses a series expansion in 1 / degrees of freedom (Abramowitz and Stegun, 26.7.5).
    """
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion = " + ".join(
        f"{term}D / pow({dof_expr}, {power})" for power, term in enumerate(terms)
    )
    return f"({expansion})"
