"""Control-chart anomaly detection using z-scores against the previous seven days with data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from watchmill.operators.marts import daily_title_views, daily_watch_time
from watchmill.toolkit.frames import union_all

DETECTORS = ("engagement_drops", "ad_anomalies", "content_surges")
BASELINE_DAYS = 7
WARNING_Z = 2
CRITICAL_Z = 3
# Small counts often give a z-score exactly at a threshold; floating-point error must not push it over.
Z_TOLERANCE = 1e-9


def with_rolling_z_scores(
    df: DataFrame,
    value_col: str,
    partition_cols: Sequence[str] = (),
    window_size: int = BASELINE_DAYS,
) -> DataFrame:
    """Add ``baseline``, the mean of the previous ``window_size`` rows, and the z-score ``z``.

    ``df`` must have one row per key and ``full_date``, with an integer or decimal ``value_col``.
    The z-score is null if the window is incomplete, contains nulls or has zero variance.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    window = f"OVER ({partition_clause} ORDER BY full_date ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    stats_df = df.selectExpr(
        "*",
        f"sum({value_col}) {window} AS total",
        f"stddev_samp({value_col}) {window} AS spread",
        f"count({value_col}) {window} = {window_size} AS is_complete",
    )
    z_expr = f"try_divide(double({value_col} * {window_size} - total), {window_size} * spread)"
    return stats_df.selectExpr(
        "* EXCEPT (total, spread, is_complete)",
        f"CAST(total AS DECIMAL(28,8)) / {window_size} AS baseline",
        f"IF(is_complete, {z_expr}, NULL) AS z",
    )


def severity(z_expr: str = "z") -> str:
    """Return a SQL expression that maps the absolute z-score to 'critical', 'warning' or null."""
    abs_z = f"abs({z_expr})"
    return f"""
        CASE WHEN {_exceeds_threshold(abs_z, CRITICAL_Z)} THEN 'critical'
             WHEN {_exceeds_threshold(abs_z, WARNING_Z)} THEN 'warning' END
    """


def engagement_drops(watch_time_mart: DataFrame) -> DataFrame:
    """Return days when total watch time fell far below its baseline."""
    scored_df = with_rolling_z_scores(
        daily_watch_time(watch_time_mart), "watch_seconds"
    )
    return scored_df.filter(_exceeds_threshold("-z", WARNING_Z)).selectExpr(
        "full_date AS detected_date",
        "'total_watch_seconds' AS metric",
        "watch_seconds AS actual_value",
        "CAST(baseline AS DECIMAL(20,2)) AS expected_value",
        "round(z, 4) AS z_score",
        f"{severity()} AS severity",
    )


def ad_anomalies(ad_performance_mart: DataFrame) -> DataFrame:
    """Return days when a campaign's click-through or fill rate was unusually high or low."""
    rates_df = ad_performance_mart.unpivot(
        ["campaign_id", "full_date"], ["ctr", "ad_fill_rate"], "metric", "rate"
    ).selectExpr("* EXCEPT (rate)", "CAST(rate AS DECIMAL(20,4)) AS rate")
    scored_df = with_rolling_z_scores(rates_df, "rate", ["campaign_id", "metric"])
    return scored_df.filter(_exceeds_threshold("abs(z)", WARNING_Z)).selectExpr(
        "campaign_id",
        "metric",
        "full_date AS detected_date",
        "rate AS actual_value",
        "CAST(baseline AS DECIMAL(20,4)) AS expected_value",
        "round(z, 4) AS z_score",
        f"{severity()} AS severity",
    )


def content_surges(views: DataFrame) -> DataFrame:
    """Return days when a title's view count rose far above its baseline."""
    scored_df = with_rolling_z_scores(
        daily_title_views(views), "view_count", ["content_id"]
    )
    return scored_df.filter(_exceeds_threshold("z", WARNING_Z)).selectExpr(
        "content_id",
        "full_date AS detected_date",
        "view_count",
        "CAST(baseline AS DECIMAL(20,2)) AS expected_views",
        "round(z, 4) AS z_score",
        "'surge' AS trend_type",
    )


def findings(
    watch_time_mart: DataFrame, ad_performance_mart: DataFrame, views: DataFrame
) -> dict[str, DataFrame]:
    """Return the results of all three detectors, keyed by detector name."""
    return {
        "engagement_drops": engagement_drops(watch_time_mart),
        "ad_anomalies": ad_anomalies(ad_performance_mart),
        "content_surges": content_surges(views),
    }


def union_anomalies(detector_results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the detector results from ``findings`` into a common schema."""
    exprs_by_detector = {
        "engagement_drops": ("'all' AS entity",),
        "ad_anomalies": ("campaign_id AS entity",),
        "content_surges": (
            "content_id AS entity",
            "'view_count' AS metric",
            "view_count AS actual_value",
            "expected_views AS expected_value",
            "trend_type AS severity",
        ),
    }
    return union_all(
        df.selectExpr("*", *exprs_by_detector[detector]).selectExpr(
            f"'{detector}' AS detector",
            "entity",
            "metric",
            "detected_date",
            "double(actual_value)",
            "double(expected_value)",
            "z_score",
            "severity AS label",
        )
        for detector, df in detector_results.items()
    )


def _exceeds_threshold(z_expr: str, threshold: int) -> str:
    return f"{z_expr} > {threshold + Z_TOLERANCE}D"
