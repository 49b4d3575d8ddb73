"""Queries for raising, acknowledging, merging and listing alerts."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs import models
from watchmill.jobs import alerts as alert_jobs
from watchmill.jobs.histories import merge_by_month
from watchmill.models import anomalies
from watchmill.operators import alerts, histories
from watchmill.plans.landed import Landed
from watchmill.reports import operations, subscribers
from watchmill.sources.landing import Landing
from watchmill.sources.store import Store
from watchmill.toolkit.session import run_concurrently


def decision_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Store anomalies and churn scores, then overwrite the alerts with the four rules' output."""
    landed = Landed.at(spark, folder, share_views=True)
    store = Store.temporary(spark)
    findings = landed.findings
    run_concurrently(
        spark,
        lambda: models.store_scores(store, landed.churn_scores),
        lambda: models.store_findings(store, findings),
    )
    return alert_jobs.raise_alerts(store).selectExpr(
        "alert_type",
        "rule_rank",
        "alert_id",
        "severity",
        "status",
        "owner",
        "related_entity",
        "trigger_reason",
        "notify",
        "audit_log.event AS audit_events",
    )


def engagement_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return content team alerts for the 20 latest watch-time drops."""
    drops = anomalies.engagement_drops(Landed.at(spark, folder).watch_time)
    return alerts.apply_rule(alerts.ENGAGEMENT_DROP, drops)


def ad_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monetization team alerts for the 20 latest campaign anomalies."""
    ad_anomalies = anomalies.ad_anomalies(Landed.at(spark, folder).ad_performance)
    return alerts.apply_rule(alerts.AD_ANOMALY, ad_anomalies)


def churn_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention team alerts for the 20 subscribers with the highest churn risk."""
    return alerts.apply_rule(alerts.CHURN_RISK, Landed.at(spark, folder).churn_scores)


def content_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return editorial team alerts for the 20 latest view surges."""
    surges = anomalies.content_surges(Landed.at(spark, folder).views)
    return alerts.apply_rule(alerts.CONTENT_SURGE, surges)


def acknowledge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply acknowledgement requests and return alerts with updated status, owner and audit log."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    alert_jobs.import_alerts(store, landing.alerts())
    return alert_jobs.acknowledge(store, landing.ack_requests()).selectExpr(
        "alert_id",
        "alert_type",
        "severity",
        "status",
        "owner",
        "audit_log",
        "accepted_request_id",
    )


def acknowledgement_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each acknowledgement request's outcome: accepted, or the rejection reason."""
    landing = Landing(spark, folder)
    outcomes = alerts.validate_ack_requests(landing.ack_requests(), landing.alerts())
    return outcomes.select("request_id", "alert_id", "actor", "outcome")


def record_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Record notification requests, failures and deliveries, and return the stored alerts."""
    columns = ("alert_id", "status", "owner", "notified", "notify_channel", "audit_log")
    added_count = "bigint(size(recorded_entry_ids)) AS added_entries"
    return _alerts_with_notifications(Landing(spark, folder)).selectExpr(
        *columns, added_count
    )


def pending_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts with a pending notification, each with the message to send."""
    return alerts.pending_notifications(
        _alerts_with_notifications(Landing(spark, folder))
    )


def alert_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rule's daily alert count with the prior week; a spike suggests a broken rule."""
    return operations.compute_alert_volume(Landing(spark, folder).alerts())


def alert_dedupe_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate alerts by type, entity and reason, keeping the first and counting duplicates."""
    raised_alerts = Landing(spark, folder).alerts()
    history = merge_by_month(
        Store.temporary(spark), histories.ALERT_HISTORY, raised_alerts
    )
    return histories.get_distinct_alerts(history)


def alerts_list(
    spark: SparkSession,
    folder: str,
    status: str | None = "open",
    alert_type: str | None = None,
    severity: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the alerts that match the filters, newest first."""
    alerts_df = (
        Landing(spark, folder)
        .alerts()
        .drop("notify_channel", "audit_log", "resolved_at")
    )
    return operations.list_alerts(
        alerts_df, status, alert_type, severity, limit, offset
    )


def related_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest alerts related to each user."""
    landed = Landed.at(spark, folder)
    return subscribers.related_alerts(landed.users, landed.landing.alerts())


def _alerts_with_notifications(landing: Landing) -> DataFrame:
    store = Store.temporary(landing.spark)
    alert_jobs.import_alerts(store, landing.alerts())
    return alert_jobs.record_notifications(store, landing.notification_log())
