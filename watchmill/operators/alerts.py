"""Alert rules and ownership, notification tracking and acknowledgement handling."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import is_one_of, literal
from watchmill.sources.schemas import AUDIT_ENTRY_FIELDS
from watchmill.toolkit.frames import union_all, with_global_aggregates
from watchmill.toolkit.ranking import top_rows

SEVERITIES = ("info", "warning", "critical")
STATUSES = ("open", "acknowledged", "resolved")
REQUESTED = "notification_requested"
SENT = "notification_sent"
FAILED = "notification_failed"
ALERTS_PER_RULE = 20
ACKNOWLEDGING_ROLES = ("admin", "analyst")
MAX_NOTE_LENGTH = 500


@dataclass(frozen=True)
class Rule:
    """An alert rule for the top rows of the ``findings`` table, ordered by ``highest`` descending.

    The fields from ``severity`` onward are SQL expressions over a finding and its ``rule_rank``.
    """

    alert_type: str
    owner: str
    findings: str
    highest: str
    ties_by: tuple[str, ...]
    severity: str
    entity: str
    reason: str
    notify: str = "false"
    applies: str = "true"


ENGAGEMENT_DROP = Rule(
    "content_alert",
    "content_team",
    findings="engagement_drops",
    highest="detected_date",
    ties_by=(),
    severity="severity",
    entity="string(detected_date)",
    reason="""format_string('Watch time dropped to %ss on %s (expected ~%ss)',
        string(bround(actual_value)), string(detected_date), string(bround(expected_value)))""",
    notify="severity = 'critical'",
)
AD_ANOMALY = Rule(
    "monetization_alert",
    "monetization_team",
    findings="ad_anomalies",
    highest="detected_date",
    ties_by=("campaign_id", "metric"),
    severity="severity",
    entity="campaign_id",
    reason="""format_string('%s anomaly for campaign %s on %s: %s (expected ~%s)',
        metric, campaign_id, string(detected_date),
        string(bround(actual_value, 3)), string(bround(expected_value, 3)))""",
)
CHURN_RISK = Rule(
    "retention_campaign",
    "retention_team",
    findings="churn_risk_scores",
    highest="churn_probability",
    ties_by=("user_id",),
    severity="'warning'",
    entity="user_id",
    reason="""format_string('User flagged high churn risk (probability %s)',
        string(bround(CAST(churn_probability AS DECIMAL(6,5)), 2)))""",
    notify="rule_rank <= 3",
    applies="risk_tier = 'high'",
)
CONTENT_SURGE = Rule(
    "editorial_notification",
    "editorial_team",
    findings="content_surges",
    highest="detected_date",
    ties_by=("content_id",),
    severity="'info'",
    entity="content_id",
    reason="""format_string('Content %s saw a view surge on %s: %s views (expected ~%s)',
        content_id, string(detected_date), string(view_count), string(bround(expected_views)))""",
)
RULES = (ENGAGEMENT_DROP, AD_ANOMALY, CHURN_RISK, CONTENT_SURGE)


def apply_rule(rule: Rule, findings: DataFrame) -> DataFrame:
    """Return the alerts triggered by ``rule``, ranked from 1."""
    order = [F.desc(rule.highest), *rule.ties_by]
    return top_rows(
        findings.filter(rule.applies), order, ALERTS_PER_RULE, "rule_rank"
    ).selectExpr(
        "rule_rank",
        f"{literal(rule.alert_type)} AS alert_type",
        f"{rule.severity} AS severity",
        f"{literal(rule.owner)} AS owner",
        f"{rule.entity} AS related_entity",
        f"{rule.reason} AS trigger_reason",
        f"{rule.notify} AS notify",
    )


def open_alerts(
    findings: Mapping[str, DataFrame], existing: DataFrame, now: datetime
) -> DataFrame:
    """Create alerts for all rules, with initial audit entries and ids above those in ``existing``.

    Notifications are only requested here; ``apply_notification_log`` records their delivery.
    """
    triggered = union_all(
        apply_rule(rule, findings[rule.findings]).selectExpr(
            "*", f"{rule_index} AS rule_no"
        )
        for rule_index, rule in enumerate(RULES)
    )
    created_entry = _audit_entry(
        event="'created'", event_at=literal(now), detail="trigger_reason"
    )
    requested_entry = _audit_entry(
        event="'notification_requested'", event_at=literal(now)
    )
    return with_global_aggregates(
        triggered, existing, highest_id="coalesce(max(alert_id), 0)"
    ).selectExpr(
        f"highest_id + rule_no * {ALERTS_PER_RULE} + rule_rank AS alert_id",
        "* EXCEPT (highest_id, rule_no)",
        "'open' AS status",
        "false AS notified",
        "string(NULL) AS notify_channel",
        f"IF(notify, array({created_entry}, {requested_entry}), array({created_entry})) AS audit_log",
        f"{literal(now)} AS triggered_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS resolved_at",
        "bigint(NULL) AS accepted_request_id",
        "CAST(array() AS ARRAY<BIGINT>) AS recorded_entry_ids",
    )


def apply_notification_log(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Apply new entries from the sender's ``log`` and return only the updated alerts.

    Entries are appended to the audit log in time and id order. The first delivery permanently sets
    ``notified`` and the channel. Non-notification events and unknown alerts are ignored.
    """
    entry = _audit_entry(
        **{name: name for name in ("event", "event_at", "detail", "channel")}
    )
    sorted_entries = (
        f"sort_array(collect_set(struct(event_at, entry_id, {entry} AS entry))) AS new"
    )
    recorded_ids = alerts.selectExpr("explode(recorded_entry_ids) AS entry_id")
    new_entries = log.filter(is_one_of("event", (REQUESTED, SENT, FAILED)))
    new_entries = (
        new_entries.join(recorded_ids, "entry_id", "left_anti")
        .groupBy("alert_id")
        .agg(F.expr(sorted_entries))
    )
    new_entries = new_entries.selectExpr(
        "*", f"get(filter(new.entry, e -> e.event = '{SENT}'), 0) AS delivery"
    )
    updates = {
        "notified": "notified OR delivery IS NOT NULL",
        "notify_channel": "IF(notified OR delivery IS NULL, notify_channel, delivery.channel)",
        "audit_log": "concat(audit_log, new.entry)",
        "recorded_entry_ids": "concat(coalesce(recorded_entry_ids, array()), new.entry_id)",
    }
    return alerts.join(new_entries, "alert_id").selectExpr(
        *(f"{updates.get(column, column)} AS {column}" for column in alerts.columns)
    )


def pending_notifications(alerts: DataFrame) -> DataFrame:
    """Return the outbox: one message per unsent alert with a requested or failed notification."""
    message = """format_string('[%s] %s: %s (entity: %s)',
        upper(severity), alert_type, trigger_reason, coalesce(related_entity, 'None'))"""
    unsent = alerts.filter(
        f"NOT notified AND NOT exists(audit_log, e -> e.event <=> '{SENT}')"
    )
    with_attempts = unsent.selectExpr(
        "*",
        f"filter(audit_log, e -> {is_one_of('e.event', (REQUESTED, FAILED))}) AS tries",
        f"filter(audit_log, e -> e.event = '{FAILED}') AS failures",
    )
    return with_attempts.filter("size(tries) > 0").selectExpr(
        "alert_id",
        "alert_type",
        "severity",
        "status",
        f"{message} AS message",
        "array_min(tries.event_at) AS pending_since",
        "bigint(size(failures)) AS failed_attempts",
        "try_element_at(failures, -1).detail AS last_error",
    )


def validate_ack_requests(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Deduplicate and validate acknowledgement requests, adding an ``outcome`` to each.

    The earliest valid request for each open alert is accepted. Accepted requests are joined back on
    ``request_id`` to avoid skew from sorting all of an alert's requests in a single task.
    """
    rejection_reason = f"""
        CASE WHEN NOT {is_one_of("actor_role", ACKNOWLEDGING_ROLES)} THEN 'forbidden'
             WHEN alert_id < 1 OR length(note) > {MAX_NOTE_LENGTH} THEN 'invalid'
             WHEN status IS NULL THEN 'unknown_alert'
             WHEN status != 'open' THEN 'not_open' END
    """
    validated = (
        requests.distinct()
        .join(alerts.select("alert_id", "status"), "alert_id", "left")
        .selectExpr("* EXCEPT (status)", f"{rejection_reason} AS refusal")
    )
    valid_requests = validated.filter("refusal IS NULL")
    earliest_id = F.expr(
        "min_by(request_id, struct(requested_at, request_id)) AS request_id"
    )
    accepted = valid_requests.groupBy("alert_id").agg(earliest_id)
    joined = validated.join(
        accepted.selectExpr("request_id", "true AS won"), "request_id", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (refusal, won)",
        "coalesce(refusal, IF(won, 'accepted', 'not_open')) AS outcome",
    )


def apply_acknowledgements(alerts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply accepted acknowledgement requests to open alerts and return only the updated alerts."""
    entry = _audit_entry(
        event="'acknowledged'",
        event_at="requested_at",
        actor="actor",
        actor_role="actor_role",
        note="note",
    )
    updates = {
        "status": "'acknowledged'",
        "owner": "actor",
        "audit_log": f"array_append(audit_log, {entry})",
        "accepted_request_id": "request_id",
    }
    return (
        alerts.filter("status = 'open'")
        .join(outcomes.filter("outcome = 'accepted'"), "alert_id")
        .selectExpr(
            *(f"{updates.get(column, column)} AS {column}" for column in alerts.columns)
        )
    )


def _audit_entry(**fields: str) -> str:
    """Build the SQL struct for an audit log entry, defaulting omitted fields to null."""
    field_exprs = (
        f"CAST({fields.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in AUDIT_ENTRY_FIELDS.items()
    )
    return f"struct({', '.join(field_exprs)})"
