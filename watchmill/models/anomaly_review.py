"""Anomaly detector diagnostics: root cause analysis of drops and z-score threshold tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.measures import total_seconds
from watchmill.functions.sql import exprs
from watchmill.models.anomalies import (
    BASELINE_DAYS,
    Z_TOLERANCE,
    engagement_drops,
    with_rolling_z_scores,
)
from watchmill.toolkit.frames import create_small_df, union_all
from watchmill.toolkit.ranking import with_running_totals, materialize_range_buckets
from watchmill.toolkit.scratch import materialize

FACETS = {
    "genre": "genre",
    "device": "device_name",
    "region": "region",
    "title": "content_id",
}

THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)
INJECTION_INTERVAL_DAYS = 15
INJECTION_FACTORS = {
    "total_watch_seconds": 0.5,
    "ad_fill_rate": 0.5,
    "ctr": 3,
    "view_count": 3,
}
# The z-score in the direction each detector monitors: drops, surges or both.
ANOMALY_SCORE_EXPR = "CASE metric WHEN 'total_watch_seconds' THEN -z WHEN 'view_count' THEN z ELSE abs(z) END"


def rank_drop_drivers(views: DataFrame) -> DataFrame:
    """Compute the shortfall by genre, device, region and title for each watch-time drop.

    Shortfalls are measured against the drop's baseline window and ranked within each facet.
    """
    stack_args = ", ".join(f"'{facet}', {column}" for facet, column in FACETS.items())
    watch_seconds_expr = f"{total_seconds('watch_seconds')} AS total_watch_seconds"
    daily = materialize(
        views.filter("watch_seconds IS NOT NULL")
        .selectExpr("*", f"stack({len(FACETS)}, {stack_args}) AS (facet, facet_value)")
        .groupBy("full_date", "facet", "facet_value")
        .agg(*exprs(watch_seconds_expr, "count(*) AS view_count"))
    )
    genres = daily.filter("facet = 'genre'")
    dates_expr = f"collect_list(full_date) OVER (ORDER BY full_date ROWS {BASELINE_DAYS} PRECEDING)"
    comparison_dates = (
        genres.select("full_date")
        .distinct()
        .selectExpr("full_date AS detected_date", f"{dates_expr} AS days")
        .join(engagement_drops(genres), "detected_date", "left_semi")
        .selectExpr("detected_date", "explode(days) AS full_date")
    )
    actual_sum = "sum(IF(full_date = detected_date, total_watch_seconds, 0))"
    baseline_sum = "sum(IF(full_date < detected_date, total_watch_seconds, 0))"
    baseline_mean = f"CAST({baseline_sum} AS DECIMAL(28,8)) / {BASELINE_DAYS}"
    group_cols = ["detected_date", "facet"]
    shortfalls = (
        daily.join(comparison_dates, "full_date")
        .groupBy(*group_cols, "facet_value")
        .agg(
            F.expr(f"CAST({actual_sum} AS DECIMAL(20,2)) AS actual_value"),
            F.expr(f"CAST({baseline_mean} AS DECIMAL(20,2)) AS expected_value"),
        )
        .selectExpr(
            "*", "CAST(expected_value - actual_value AS DECIMAL(20,2)) AS shortfall"
        )
    )
    order = [*group_cols, F.desc("shortfall"), "facet_value"]
    sum_exprs = {"driver_rank": "1", "missed": "shortfall"}
    ranked = with_running_totals(
        materialize_range_buckets(shortfalls, order), order, sum_exprs, group_cols
    )
    share_expr = (
        "try_divide(double(shortfall), double(missed_total)) AS shortfall_share"
    )
    return ranked.selectExpr(*shortfalls.columns, share_expr, "driver_rank")


def build_detector_series(title_days: DataFrame, ad_mart: DataFrame) -> DataFrame:
    """Return the three detectors' inputs in long format: metric, entity, date and decimal value."""
    watch_time = title_days.groupBy("full_date").agg(
        F.sum("watch_seconds").alias("value")
    )
    rates_expr = "stack(2, 'ctr', ctr, 'ad_fill_rate', ad_fill_rate) AS (metric, value)"
    series = (
        watch_time.dropna().selectExpr(
            "*", "'all' AS entity", "'total_watch_seconds' AS metric"
        ),
        title_days.selectExpr(
            "full_date",
            "content_id AS entity",
            "'view_count' AS metric",
            "view_count AS value",
        ),
        ad_mart.selectExpr("full_date", "campaign_id AS entity", rates_expr),
    )
    decimal_value = "CAST(value AS DECIMAL(24,4)) AS value"
    return union_all(
        df.selectExpr("metric", "entity", "full_date", decimal_value) for df in series
    )


def evaluate_thresholds(
    series: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute precision and recall per metric and z-score threshold using synthetic anomalies.

    Real series are unlabelled, so anomalies are injected by halving or tripling every 15th day.
    """
    day_number = "row_number() OVER (PARTITION BY metric, entity ORDER BY full_date)"
    factor_cases = " ".join(
        f"WHEN '{name}' THEN {factor}" for name, factor in INJECTION_FACTORS.items()
    )
    injected = series.selectExpr(
        "*",
        f"({day_number} % {INJECTION_INTERVAL_DAYS} = 0 AND value > 0) IS TRUE AS planted",
    ).selectExpr(
        "*", f"value * IF(planted, CASE metric {factor_cases} END, 1) AS altered"
    )
    scored = with_rolling_z_scores(injected, "altered", ["metric", "entity"])
    # Placeholder rows keep metrics with no data in the result without affecting the counts.
    metrics = create_small_df(
        series.sparkSession, ({"metric": metric} for metric in INJECTION_FACTORS)
    )
    f1_rank = "rank() OVER (PARTITION BY metric ORDER BY f1 DESC, threshold)"
    threshold_literals = ", ".join(f"{float(threshold)!r}D" for threshold in thresholds)
    return (
        union_all([scored, metrics])
        .selectExpr("*", f"explode(array({threshold_literals})) AS threshold")
        .selectExpr(
            "*",
            f"({ANOMALY_SCORE_EXPR} > threshold + {Z_TOLERANCE}D) IS TRUE AS flagged",
        )
        .groupBy("metric", "threshold")
        .agg(
            *exprs(
                "count_if(planted AND flagged) AS tp",
                "count_if(NOT planted AND flagged) AS fp",
                "count_if(planted AND NOT flagged) AS fn",
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(tp, tp + fp), 0) AS precision_rate",
            "coalesce(try_divide(tp, tp + fn), 0) AS recall_rate",
            "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
        )
        .selectExpr("*", f"{f1_rank} = 1 AS is_best")
    )
