from decimal import Decimal

import pytest

from tests.support import START, collect_by_key, column, day, minute
from watchmill.jobs import alerts as jobs
from watchmill.operators import alerts
from watchmill.reports.operations import compute_alert_volume
from watchmill.sources.catalog import MODELS
from watchmill.sources.schemas import ACK_REQUEST_SCHEMA, NOTIFICATION_LOG_SCHEMA

FINDINGS = {
    "engagement_drops": [
        (
            day(0),
            "total_watch_seconds",
            Decimal("1234566.50"),
            Decimal("7.50"),
            -4.0,
            "critical",
        )
    ],
    "ad_anomalies": [
        ("c%s", "ctr", day(1), Decimal("0.0625"), Decimal(0), 2.5, "warning")
    ],
    "churn_risk_scores": [
        (f"u{n:02}", 1, False, 0.665, 0.665, "high") for n in range(25)
    ]
    + [("calm", 0, False, 0.1, 0.1, "low")],
    "content_surges": [("t1", day(2), 1200, Decimal("2.50"), 9.0, "surge")],
}


@pytest.fixture
def raised(store, frame):
    for table_name, rows in FINDINGS.items():
        store.replace(table_name, frame(MODELS[table_name].columns, rows))
    return jobs.raise_alerts(store, START)


def test_trigger_reasons_use_half_even_rounding(raised):
    assert list(dict.fromkeys(column(raised, "trigger_reason", "alert_id"))) == [
        "Watch time dropped to 1234566s on 2025-03-03 (expected ~8s)",
        "ctr anomaly for campaign c%s on 2025-03-04: 0.062 (expected ~0.000)",
        "User flagged high churn risk (probability 0.66)",
        "Content t1 saw a view surge on 2025-03-05: 1200 views (expected ~2)",
    ]
    alerts_by_entity = collect_by_key(raised, "related_entity")
    assert len(alerts_by_entity) == 23 and "u19" in alerts_by_entity
    for entity, alert in alerts_by_entity.items():
        is_urgent = entity in ("2025-03-03", "u00", "u01", "u02")
        audit_events = [entry.event for entry in alert.audit_log]
        assert audit_events == (
            ["created", "notification_requested"] if is_urgent else ["created"]
        )
        assert alert.audit_log[0][1:3] == (START, alert.trigger_reason)
    outbox = column(alerts.pending_notifications(raised), "message", "alert_id")
    assert len(outbox) == 4 and outbox[0].startswith(
        "[CRITICAL] content_alert: Watch time"
    )


def test_rerun_replaces_alerts_and_assigns_new_ids(store, raised):
    rerun_ids = column(jobs.raise_alerts(store), "alert_id")
    assert len(rerun_ids) == raised.count()
    assert min(rerun_ids) > max(column(raised, "alert_id"))


def test_acknowledge_accepts_first_valid_request_and_is_idempotent(
    store, raised, frame
):
    # Synthetic staff names and requests.
    requests = [
        (1, 1, "ana", "viewer", None, minute(1)),
        (2, 1, "ben", "admin", "x" * 501, minute(2)),
        (4, 1, "dee", "admin", None, minute(3)),
        (3, 1, "cam", "analyst", "🎬" * 500, minute(3)),
        (3, 1, "cam", "analyst", "🎬" * 500, minute(3)),
        (5, 0, "eli", "admin", None, minute(0)),
        (6, 999, "fay", "admin", None, minute(0)),
    ]
    first_run = collect_by_key(
        jobs.acknowledge(store, frame(ACK_REQUEST_SCHEMA, requests)), "alert_id"
    )
    requests.append((7, 1, "gus", "admin", None, minute(0)))
    second_run = collect_by_key(
        jobs.acknowledge(store, frame(ACK_REQUEST_SCHEMA, requests)), "alert_id"
    )

    assert second_run == first_run
    original = collect_by_key(raised, "alert_id")
    assert [
        alert_id for alert_id in original if original[alert_id] != first_run[alert_id]
    ] == [1]
    assert (first_run[1].status, first_run[1].owner) == ("acknowledged", "cam")
    assert first_run[1].audit_log[:-1] == original[1].audit_log
    expected = "forbidden invalid accepted not_open invalid unknown_alert not_open"
    assert (
        column(store.read("ack_outcomes"), "outcome", "request_id") == expected.split()
    )


def test_stale_requests_do_not_acknowledge_alerts_after_full_run(store, raised, frame):
    requests_df = frame(ACK_REQUEST_SCHEMA, [(1, 1, "ana", "admin", None, minute(1))])
    jobs.acknowledge(store, requests_df)
    jobs.clear_alerts(store)
    jobs.raise_alerts(store)
    assert set(column(jobs.acknowledge(store, requests_df), "status")) == {"open"}


def test_delivered_notification_is_permanently_removed_from_outbox(
    store, raised, frame
):
    entries = [
        (3, 1, alerts.SENT, "chat", None, minute(1)),
        (2, 1, alerts.SENT, "email", None, minute(1)),
        (2, 1, alerts.SENT, "email", None, minute(1)),
        (1, 1, alerts.FAILED, "chat", "too late", minute(2)),
        (4, 41, alerts.FAILED, "chat", "timeout", minute(-5)),
        (5, 41, alerts.FAILED, None, "", minute(3)),
        (6, 42, alerts.SENT.upper(), "chat", None, minute(1)),
        (7, 999, alerts.SENT, "chat", None, minute(1)),
    ]
    log_df = frame(NOTIFICATION_LOG_SCHEMA, entries)
    first_run = collect_by_key(jobs.record_notifications(store, log_df), "alert_id")
    assert (
        collect_by_key(jobs.record_notifications(store, log_df), "alert_id")
        == first_run
    )
    assert (first_run[1].notified, first_run[1].notify_channel) == (True, "email")
    assert [entry.event for entry in first_run[1].audit_log[2:]] == [
        alerts.SENT
    ] * 2 + [alerts.FAILED]
    outbox = collect_by_key(
        alerts.pending_notifications(store.read("alerts")), "alert_id"
    )
    expected_pending = {
        41: (minute(-5), 2, ""),
        42: (START, 0, None),
        43: (START, 0, None),
    }
    assert {alert_id: row[-3:] for alert_id, row in outbox.items()} == expected_pending


def test_alert_volume_zero_fills_missing_days_and_flags_only_spikes(frame):
    counts_by_type = {
        "spiking": [1, 0, 2, 1, 0, 2, 1, 9],
        "fading": [5, 6, 5, 6, 5, 6, 5],
        "new": [0] * 7 + [3],
    }
    rows = [
        (alert_type, minute(1440 * day_offset))
        for alert_type, daily_counts in counts_by_type.items()
        for day_offset, alert_count in enumerate(daily_counts)
        for _ in range(alert_count)
    ]
    volume_df = compute_alert_volume(
        frame("alert_type STRING, triggered_at TIMESTAMP_NTZ", rows)
    )
    volume = collect_by_key(volume_df, "alert_type", "full_date")
    assert len(volume) == 24 and volume["spiking", day(6)][2:] == (
        1,
        None,
        None,
        None,
        None,
    )
    assert volume["spiking", day(7)][2:] == (
        9,
        1,
        9,
        pytest.approx(8 / (2 / 3) ** 0.5),
        "critical",
    )
    assert volume["new", day(7)][2:] == (3, 0, None, None, None)
    assert (
        volume["fading", day(7)].z_score < -3
        and volume["fading", day(7)].spike_severity is None
    )
