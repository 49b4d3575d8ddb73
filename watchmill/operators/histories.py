"""History tables that track the earliest row, latest row and row count per key.

Deliveries are merged one at a time using only min and max, including for per-delivery row counts.
The merge is therefore idempotent and order-independent, and a delivery can be replayed after rows
are appended to it.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs, literal
from watchmill.operators.cleaning import apply_value_rules, trim_values
from watchmill.sources.schemas import SUBSCRIPTIONS

ROW_COUNT = "aggregate(map_values(rows_by_delivery), 0L, (total, more) -> total + more)"


@dataclass(frozen=True)
class HistorySpec:
    """A history table definition. ``earliest`` and ``latest`` must start with the sort column."""

    table: str
    key: tuple[str, ...]
    dated_by: str
    earliest: tuple[str, ...]
    latest: tuple[str, ...]


SUBSCRIPTION_HISTORY = HistorySpec(
    "subscription_history",
    key=("subscription_id",),
    dated_by="landed_on",
    earliest=("line_no", "user_id", "plan", "start_date", "status"),
    latest=("line_no", "status", "landed_on"),
)
ALERT_HISTORY = HistorySpec(
    "alert_history",
    key=("alert_type", "related_entity", "trigger_reason"),
    dated_by="triggered_at",
    earliest=("alert_id", "severity", "status", "owner", "triggered_at", "audit_log"),
    latest=("triggered_at",),
)


def merged(
    spec: HistorySpec,
    existing_df: DataFrame,
    incoming_df: DataFrame,
    delivery_date: date,
) -> DataFrame:
    """Merge one delivery with the existing history and return the rows to upsert."""
    updates_df = incoming_df.groupBy(*spec.key).agg(
        *exprs(
            f"min(struct({', '.join(spec.earliest)})) AS earliest",
            f"max(struct({', '.join(spec.latest)})) AS latest",
            f"map({literal(delivery_date)}, count(*)) AS delivered",
        )
    )
    join_condition = F.expr(
        " AND ".join(f"new.{column} <=> old.{column}" for column in spec.key)
    )
    merged_counts_expr = (
        "map_zip_with(old.rows_by_delivery, new.delivered, (_, a, b) -> greatest(a, b))"
    )
    return (
        updates_df.alias("new")
        .join(existing_df.alias("old"), join_condition, "left")
        .selectExpr(
            *(f"new.{column}" for column in spec.key),
            "least(old.earliest, new.earliest) AS earliest",
            "greatest(old.latest, new.latest) AS latest",
            f"coalesce({merged_counts_expr}, new.delivered) AS rows_by_delivery",
        )
    )


def clean_status_updates(subscription_lines: DataFrame) -> DataFrame:
    """Clean the subscription lines that have an id, without deduplicating them."""
    lines = trim_values(
        SUBSCRIPTIONS, subscription_lines.filter("subscription_id IS NOT NULL")
    )
    return apply_value_rules(SUBSCRIPTIONS, lines, "line_no", "landed_on")


def get_current_subscriptions(
    subscription_history: DataFrame, users: DataFrame
) -> DataFrame:
    """Return known users' subscriptions with their original attributes and latest status."""
    subscriptions = subscription_history.selectExpr(
        "subscription_id",
        "earliest.user_id",
        "earliest.plan",
        "earliest.start_date",
        "earliest.status AS first_status",
        "latest.status",
        "latest.line_no AS last_line_no",
        "latest.landed_on AS updated_on",
        f"{ROW_COUNT} AS line_count",
    )
    return subscriptions.join(users, "user_id", "left_semi").selectExpr(
        *subscriptions.columns
    )


def get_distinct_alerts(alert_history: DataFrame) -> DataFrame:
    """Return the first alert per type, entity and reason, with a count of suppressed duplicates."""
    return alert_history.selectExpr(
        "earliest.alert_id",
        *ALERT_HISTORY.key,
        "earliest.severity",
        "earliest.status",
        "earliest.triggered_at",
        f"{ROW_COUNT} - 1 AS suppressed_count",
        "latest.triggered_at AS last_triggered_at",
    )
