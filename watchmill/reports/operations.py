"""Alert and run log reports for on-call engineers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs
from watchmill.models.anomalies import BASELINE_DAYS, with_rolling_z_scores, severity
from watchmill.operators.health_checks import recent_failures_expr
from watchmill.toolkit.frames import filter_by_values, with_global_aggregates
from watchmill.toolkit.ranking import paginate

PAGE_SIZE = 50
RECENT_ATTEMPTS = 10


def list_alerts(
    alerts: DataFrame,
    status: str | None = None,
    alert_type: str | None = None,
    severity: str | None = None,
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of alerts matching all given filters, newest first."""
    filtered = filter_by_values(
        alerts, status=status, alert_type=alert_type, severity=severity
    )
    page = paginate(filtered, [F.desc("alert_id")], limit, offset)
    return page.selectExpr("alert_id", "* EXCEPT (alert_id)")


def compute_alert_volume(alerts: DataFrame) -> DataFrame:
    """Compare daily alert counts per type with the trailing week's baseline.

    Days without alerts count as zero. Spikes are assigned a severity.
    """
    counts = alerts.groupBy(
        *exprs("alert_type", "date(triggered_at) AS full_date")
    ).count()
    types = counts.select("alert_type").distinct()
    calendar = with_global_aggregates(
        types, counts, days="sequence(min(full_date), max(full_date))"
    )
    daily = (
        calendar.selectExpr("alert_type", "posexplode(days) AS (day_no, full_date)")
        .join(counts, ["alert_type", "full_date"], "left")
        .selectExpr("*", "coalesce(count, 0) AS alert_count")
    )
    baseline_window = f"""OVER (PARTITION BY alert_type ORDER BY full_date
        ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"""
    baseline_mean = (
        f"IF(day_no >= {BASELINE_DAYS}, avg(alert_count) {baseline_window}, NULL)"
    )
    return with_rolling_z_scores(daily, "alert_count", ["alert_type"]).selectExpr(
        "alert_type",
        "full_date",
        "alert_count",
        f"{baseline_mean} AS baseline_count",
        f"try_divide(alert_count, {baseline_mean}) AS volume_ratio",
        "z AS z_score",
        f"IF(z > 0, {severity()}, NULL) AS spike_severity",
    )


def recent_runs(
    run_log: DataFrame, now: datetime, limit: int = RECENT_ATTEMPTS
) -> DataFrame:
    """Return the latest task attempts and the failed task count for the 24 hours before ``now``."""
    attempts = run_log.selectExpr(
        "log_id", "dag_id", "task_id", "status", "message", "logged_at"
    )
    latest = attempts.orderBy(F.desc("log_id")).limit(limit)
    return with_global_aggregates(
        latest, run_log, failed_last_24h=recent_failures_expr(now)
    )
