"""Maintain the alerts table: creation, import, notification status and acknowledgements."""

from datetime import datetime

from pyspark.sql import DataFrame

from watchmill.functions.times import utc_now
from watchmill.operators.alerts import (
    RULES,
    apply_acknowledgements,
    validate_ack_requests,
    open_alerts,
    apply_notification_log,
)
from watchmill.sources.store import Store


def raise_alerts(store: Store, now: datetime | None = None) -> DataFrame:
    """Overwrite the alerts table with alerts generated from stored anomalies and churn scores."""
    findings = {rule.findings: store.read(rule.findings) for rule in RULES}
    return store.replace(
        "alerts",
        open_alerts(findings, _update_id_high_water_mark(store), now or utc_now()),
    )


def import_alerts(store: Store, alerts_df: DataFrame) -> None:
    """Overwrite the alerts table with alerts from an external source."""
    imported_df = alerts_df.selectExpr(
        "*",
        "int(NULL) AS rule_rank",
        "notified AS notify",
        "bigint(NULL) AS accepted_request_id",
        "CAST(array() AS ARRAY<BIGINT>) AS recorded_entry_ids",
    )
    _update_id_high_water_mark(store)
    store.replace("alerts", imported_df)


def clear_alerts(store: Store) -> None:
    """Truncate the alerts table. Its IDs are never reused."""
    _update_id_high_water_mark(store)
    if (table := store.table("alerts")).exists:
        table.clear()


def record_notifications(store: Store, log_df: DataFrame) -> DataFrame:
    """Apply each notification log entry to the stored alerts once, and return all alerts."""
    alerts_table = store.table("alerts")
    alerts_table.upsert(apply_notification_log(alerts_table.read(), log_df))
    return alerts_table.read()


def acknowledge(store: Store, requests_df: DataFrame) -> DataFrame:
    """Apply acknowledgement requests to the stored alerts, and return all alerts.

    Each request is validated once, and its outcome is written to ``ack_outcomes`` before any alert
    is updated. This is idempotent: a rerun completes an interrupted run and is otherwise a no-op.
    """
    alerts_table = store.table("alerts")
    outcomes_table = store.table("ack_outcomes")
    outcomes_table.insert_unseen(
        validate_ack_requests(requests_df, alerts_table.read())
    )
    outcomes_df = outcomes_table.read().join(requests_df, "request_id", "left_semi")
    alerts_table.upsert(apply_acknowledgements(alerts_table.read(), outcomes_df))
    return alerts_table.read()


def _update_id_high_water_mark(store: Store) -> DataFrame:
    """Persist and return the highest alert ID so far, so stale requests can't match new alerts."""
    alerts_table = store.table("alerts")
    max_id_table = store.table("highest_retired_id")
    if alerts_table.exists:
        ids_df = max_id_table.read().union(alerts_table.read().select("alert_id"))
        max_id_table.replace(ids_df.selectExpr("max(alert_id) AS alert_id"))
    return max_id_table.read()
