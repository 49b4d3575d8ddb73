import numpy as np
import pytest

from tests.support import collect_by_key, column, day
from watchmill.models import anomalies, forecasting, seasonality
from watchmill.queries import models as queries

DAILY_SCHEMA = "full_date DATE, watch_seconds DOUBLE"
SERIES_SCHEMA = "series STRING, entity STRING, metric STRING, full_date DATE, value DOUBLE, trials BIGINT"
WEEKLY_SEASONALITY = np.array([0, -50, -100, -50, 100, 600, 400])


def generate_seasonal_values(num_days: int, noise: float, seed: int = 5) -> np.ndarray:
    days = np.arange(num_days)
    return (
        2000
        + 5 * days
        + WEEKLY_SEASONALITY[days % 7]
        + np.random.default_rng(seed).normal(0, noise, num_days)
    )


def build_design_matrix(days) -> np.ndarray:
    return np.column_stack([days, np.eye(7)[np.asarray(days) % 7]])


def test_z_scores_require_full_nonconstant_baseline_and_thresholds_are_exclusive(frame):
    unit_stddev_baseline = [9, 9, 9, 10, 11, 11, 11]
    series = {
        "short": [1, 2, 3, 4, 5, 6, 99],
        "flat": [5] * 7 + [99],
        "holed": [1, 2, None, 4, 5, 6, 7, 99],
        "on_two": [*unit_stddev_baseline, 12],
        "on_three": [*unit_stddev_baseline, 7],
        "beyond": [*unit_stddev_baseline, 14],
    }
    rows = [
        (name, day(3 * (n - len(values))), value)
        for name, values in series.items()
        for n, value in enumerate(values, 1)
    ]
    scored_df = anomalies.with_rolling_z_scores(
        frame("k STRING, full_date DATE, v INT", rows), "v", ["k"]
    )
    latest_df = scored_df.where(f"full_date = '{day(0)}'").selectExpr(
        "k", "z", anomalies.severity()
    )
    assert {
        name: (z and round(z, 6), severity) for name, z, severity in latest_df.collect()
    } == {
        "short": (None, None),
        "flat": (None, None),
        "holed": (None, None),
        "on_two": (2, None),
        "on_three": (-3, "warning"),
        "beyond": (4, "critical"),
    }


def test_linear_forecast_is_flat_for_single_day_and_empty_without_history(frame):
    forecast = forecasting.linear_forecast(
        frame(DAILY_SCHEMA, [(day(0), 12.5)])
    ).collect()
    assert [row[:4] for row in forecast] == [
        (day(n), 12.5, 12.5, 12.5) for n in range(1, 8)
    ]
    assert forecasting.linear_forecast(frame(DAILY_SCHEMA, [])).isEmpty()


def test_linear_forecast_uses_calendar_days_and_allows_negative_values(frame):
    forecast = forecasting.linear_forecast(
        frame(DAILY_SCHEMA, [(day(0), 50.0), (day(4), 10.0)]), 2
    )
    assert column(forecast, "predicted_watch_seconds", "forecast_date") == [0.0, -10.0]


def test_seasonal_forecast_matches_least_squares_fit_and_prediction_interval(frame):
    days = [n for n in range(40) if n not in (10, 37)]
    values = generate_seasonal_values(40, noise=30)[days]
    history = frame(
        DAILY_SCHEMA, [(day(n), value) for n, value in zip(days, values, strict=True)]
    )
    forecast = (
        seasonality.seasonal_forecast(history, horizon_days=10)
        .orderBy("horizon")
        .collect()
    )

    x_train = build_design_matrix(days)
    x_future = build_design_matrix(range(40, 50))
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(x_train, values)
    leverage = np.diag(x_future @ np.linalg.inv(x_train.T @ x_train) @ x_future.T)
    t_975_dof_30 = 2.042272
    margin = t_975_dof_30 * np.sqrt(residual_sum_squares / 30 * (1 + leverage))
    assert [row.forecast_date for row in forecast] == [day(n) for n in range(40, 50)]
    expected = x_future @ coefficients
    assert [row.upper_bound for row in forecast] == pytest.approx(
        expected + margin, abs=0.01
    )
    assert [row.lower_bound for row in forecast] == pytest.approx(
        expected - margin, abs=0.01
    )
    for row in forecast:
        component_sum = row.level + row.horizon * row.trend_per_day + row.weekday_effect
        assert component_sum == pytest.approx(row.predicted_watch_seconds, abs=0.1)


def test_seasonal_forecast_outperforms_linear_and_meets_interval_coverage_on_holdout(
    frame,
):
    covered = []
    for seed in range(8):
        values = generate_seasonal_values(150, noise=30, seed=seed)
        history, holdout = (
            frame(DAILY_SCHEMA, [(day(n), values[n]) for n in range(100)]),
            values[100:],
        )
        seasonal, linear = (
            model(history, 50).orderBy("forecast_date").toPandas()
            for model in (seasonality.seasonal_forecast, forecasting.linear_forecast)
        )
        errors = [
            (forecast.predicted_watch_seconds - holdout).abs()
            for forecast in (seasonal, linear)
        ]
        assert errors[0].mean() < errors[1].mean() / 4
        covered.extend(
            (seasonal.lower_bound < holdout) & (holdout < seasonal.upper_bound)
        )
    assert 0.9 < np.mean(covered) < 0.99


def test_short_series_forecast_omits_weekday_effects_and_prediction_interval(frame):
    forecast = seasonality.seasonal_forecast(
        frame(DAILY_SCHEMA, [(day(0), 10.0), (day(1), 12.0)]), 2
    )
    assert column(forecast, "predicted_watch_seconds") == [14.0, 16.0]
    assert column(forecast, "upper_bound") == [None, None]


def test_seasonal_anomalies_flag_weekend_drop_but_ignore_seasonality_and_noise(frame):
    values = generate_seasonal_values(70, noise=10)
    saturday = 47
    values[saturday] -= 600
    rows = [
        ("watch_time", "all", "seconds", day(n), value)
        for n, value in enumerate(values)
    ]
    for n in range(30):
        rows.append(("title", "quiet", "views", day(n), 3.0 if n == 9 else 1.0))
        rows.append(("title", "hit", "views", day(n), 40.0 if n == 9 else 1.0))
        rows.append(("ad", "tiny", "ctr", day(n), 0.5 if n == 9 else 0.0, 2))
        rows.append(("ad", "large", "ctr", day(n), 0.5 if n == 9 else 0.0, 500))
        rows.append(("ad", "weekly", "ctr", day(7 * n), 0.1, 500))
    detected = collect_by_key(
        seasonality.detect_seasonal_anomalies(frame(SERIES_SCHEMA, rows)), "entity"
    )

    assert {
        entity: (row.detected_date, row.direction) for entity, row in detected.items()
    } == {
        "all": (day(saturday), "drop"),
        "hit": (day(9), "surge"),
        "large": (day(9), "surge"),
    }
    inlier_days = np.delete(np.arange(70), saturday)
    coefficients = np.linalg.lstsq(
        build_design_matrix(inlier_days), values[inlier_days]
    )[0]
    assert detected["all"].expected_value == pytest.approx(
        (build_design_matrix([saturday]) @ coefficients)[0]
    )


def test_repeated_outages_are_all_detected_and_do_not_bias_forecast(frame):
    values = generate_seasonal_values(91, noise=10)
    outage_days = [9, 30, 51, 72]
    history = [
        (day(n), values[n] * (0.6 if n in outage_days else 1)) for n in range(84)
    ]
    series = frame(
        SERIES_SCHEMA, [("watch_time", "all", "seconds", *point) for point in history]
    )
    critical_df = seasonality.detect_seasonal_anomalies(series).where(
        "severity = 'critical'"
    )
    assert column(critical_df, "detected_date") == [day(n) for n in outage_days]

    forecast = seasonality.seasonal_forecast(frame(DAILY_SCHEMA, history))
    predicted = column(forecast, "predicted_watch_seconds", "horizon")
    assert predicted == pytest.approx(values[84:], abs=40)


@pytest.mark.parametrize("length", [21, 84])
def test_false_positive_rate_matches_three_sigma_threshold(frame, length):
    rows = [
        ("watch_time", str(seed), "seconds", day(n), value)
        for seed in range(21_000 // length)
        for n, value in enumerate(generate_seasonal_values(length, noise=10, seed=seed))
    ]
    anomaly_count = seasonality.detect_seasonal_anomalies(
        frame(SERIES_SCHEMA, rows)
    ).count()
    assert anomaly_count / len(rows) == pytest.approx(0.0027, rel=0.4)


def test_seasonal_queries_run_on_sample_data(spark, sample):
    forecast = queries.seasonal_forecast(spark, sample).collect()
    assert len(forecast) == 7
    assert all(
        row.lower_bound < row.predicted_watch_seconds < row.upper_bound
        for row in forecast
    )
    detected = collect_by_key(
        queries.seasonal_anomalies(spark, sample), "entity", "metric", "detected_date"
    )
    assert detected and all(
        abs(row.z_score) >= seasonality.WARNING_Z for row in detected.values()
    )
