"""Explicit schemas for all inputs. Schema inference is never used."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Source:
    """A file source whose columns all arrive as strings. The first column is its business key."""

    name: str
    columns: tuple[str, ...]
    time_column: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        """Columns that must reference an existing user or title."""
        return tuple(
            column for column in self.columns[1:] if column in ("user_id", "content_id")
        )

    @property
    def raw_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def file_name(self) -> str:
        return f"{self.raw_name}.csv"

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} STRING" for column in self.columns)

    @property
    def landed_schema(self) -> str:
        """DDL schema with the line number and landing date, followed by the string columns."""
        return f"line_no BIGINT, landed_on DATE, {self.text_schema}"


USERS = Source("users", ("user_id", "subscription_type", "region", "device"))
CONTENT = Source(
    "content", ("content_id", "genre", "language", "release_date", "duration")
)
VIEWS = Source(
    "views",
    (
        "event_id",
        "user_id",
        "content_id",
        "event_type",
        "watch_seconds",
        "event_timestamp",
    ),
    time_column="event_timestamp",
)
ADS = Source(
    "ads",
    (
        "ad_event_id",
        "user_id",
        "content_id",
        "campaign_id",
        "impression",
        "click",
        "event_timestamp",
    ),
    time_column="event_timestamp",
)
SUBSCRIPTIONS = Source(
    "subscriptions", ("subscription_id", "user_id", "plan", "status", "start_date")
)
SUPPORT = Source(
    "support",
    ("ticket_id", "user_id", "issue_type", "created_at"),
    time_column="created_at",
)
SOURCES = (USERS, CONTENT, VIEWS, ADS, SUBSCRIPTIONS, SUPPORT)
# Maps each foreign key column to the source it references.
PARENT_SOURCES = {USERS.key: USERS, CONTENT.key: CONTENT}

MESSAGE_SCHEMA = "msg_no BIGINT, topic STRING, msg_key STRING, payload STRING, received_at TIMESTAMP_NTZ"
AUDIT_ENTRY_FIELDS = {
    "event": "STRING",
    "event_at": "TIMESTAMP_NTZ",
    "detail": "STRING",
    "channel": "STRING",
    "actor": "STRING",
    "actor_role": "STRING",
    "note": "STRING",
}
AUDIT_ENTRY_TYPE = f"STRUCT<{', '.join(map(': '.join, AUDIT_ENTRY_FIELDS.items()))}>"
ALERT_SCHEMA = f"""
    alert_id BIGINT, alert_type STRING, severity STRING, status STRING, owner STRING,
    trigger_reason STRING, related_entity STRING, notified BOOLEAN, notify_channel STRING,
    audit_log ARRAY<{AUDIT_ENTRY_TYPE}>, triggered_at TIMESTAMP_NTZ, resolved_at TIMESTAMP_NTZ
"""
ACK_REQUEST_SCHEMA = """
    request_id BIGINT, alert_id BIGINT, actor STRING, actor_role STRING, note STRING,
    requested_at TIMESTAMP_NTZ
"""
RUN_LOG_SCHEMA = """
    log_id BIGINT, dag_id STRING, task_id STRING, run_id STRING, status STRING, message STRING,
    logged_at TIMESTAMP_NTZ
"""
NOTIFICATION_LOG_SCHEMA = """
    entry_id BIGINT, alert_id BIGINT, event STRING, channel STRING, detail STRING,
    event_at TIMESTAMP_NTZ
"""
