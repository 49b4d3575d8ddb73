"""Sessionization of view events.

A shared account can cause heavy data skew, so no window here runs over all of a user's events.
Events are pre-aggregated per user and short time slot, and only a bounded number of rows per slot
are then sorted per user.
"""

from pyspark.sql import DataFrame

from watchmill.functions.measures import total_seconds, total_seconds_or_zero
from watchmill.functions.sql import exprs
from watchmill.functions.times import time_bucket_start
from watchmill.toolkit.ranking import skew_join_grouping_key
from watchmill.toolkit.scratch import materialize

IDLE_MINUTES = 30
SLOT_MINUTES = 60
# A slot's first N sessions and its last are numbered in the per-user window; the rest by a join.
LEADING_PARTIAL_SESSIONS = 16


def sessionize_views(views: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Group view events into single-title sessions, numbered from 1 per user.

    A session ends at a change of title or a gap of more than ``idle_minutes``. Events with the same
    timestamp are ordered by ``event_id``.
    """
    partials = materialize(_build_partial_sessions(views, idle_minutes))
    is_boundary = f"piece_no <= {LEADING_PARTIAL_SESSIONS} OR ends_slot"
    boundary = partials.filter(is_boundary)
    interior = partials.filter(f"NOT ({is_boundary})")
    numbered = _number_boundary_sessions(boundary, idle_minutes)
    merged_sessions = numbered.groupBy("user_id", "session_no", "content_id").agg(
        *exprs(
            "min(started_at) AS started_at",
            "max(ended_at) AS ended_at",
            "sum(event_count) AS event_count",
            f"{total_seconds('total_watch_seconds')} AS total_watch_seconds",
            "bool_or(completed) AS completed",
        )
    )
    # Interior sessions are already complete, so number them by offset from the slot's last session.
    skewed_users = interior.select("user_id").distinct()
    skewed_sessions = _number_boundary_sessions(
        boundary.join(skewed_users, "user_id", "left_semi"), idle_minutes
    )
    offsets = skewed_sessions.filter("ends_slot").selectExpr(
        "user_id", "slot", "session_no - piece_no AS sessions_before"
    )
    interior_sessions = interior.join(offsets, ["user_id", "slot"]).selectExpr(
        "*", "sessions_before + piece_no AS session_no"
    )
    return merged_sessions.unionByName(
        interior_sessions.select(*merged_sessions.columns)
    )


def _build_partial_sessions(views: DataFrame, idle_minutes: int) -> DataFrame:
    """Sessionize each user and slot independently, numbering sessions from 1 as ``piece_no``."""
    slot_window = "PARTITION BY user_id, slot ORDER BY event_timestamp, event_id"
    continues = _continues_session(
        "event_timestamp", "event_timestamp", slot_window, idle_minutes
    )
    return (
        views.selectExpr(
            "*", f"{time_bucket_start('event_timestamp', SLOT_MINUTES)} AS slot"
        )
        .selectExpr(
            "*",
            f"IF({continues}, 0, 1) AS starts",
            f"lead(slot) OVER ({slot_window}) IS NULL AS ends_slot",
        )
        .selectExpr(
            "*",
            f"sum(starts) OVER ({slot_window} ROWS UNBOUNDED PRECEDING) AS piece_no",
        )
        .groupBy("user_id", "slot", "piece_no", "content_id")
        .agg(
            *exprs(
                "min(event_timestamp) AS started_at",
                "max(event_timestamp) AS ended_at",
                "count(*) AS event_count",
                f"{total_seconds_or_zero('watch_seconds')} AS total_watch_seconds",
                "bool_or(event_type = 'complete') AS completed",
                "bool_or(ends_slot) AS ends_slot",
            )
        )
    )


def _number_boundary_sessions(
    boundary_sessions: DataFrame, idle_minutes: int
) -> DataFrame:
    """Add ``session_no`` to the leading and last partial sessions of each slot."""
    window = "PARTITION BY user_id ORDER BY slot, piece_no"
    continues = _continues_session("started_at", "ended_at", window, idle_minutes)
    increment = f"IF(piece_no > 1, piece_no - lag(piece_no) OVER ({window}), IF({continues}, 0, 1))"
    return boundary_sessions.selectExpr("*", f"{increment} AS started").selectExpr(
        "*", f"sum(started) OVER ({window} ROWS UNBOUNDED PRECEDING) AS session_no"
    )


def _continues_session(start: str, end: str, window: str, idle_minutes: int) -> str:
    """Return a SQL predicate for whether a row shares the previous row's session in ``window``."""
    return f"""
        content_id = lag(content_id) OVER ({window})
        AND {start} <= lag({end}) OVER ({window}) + INTERVAL {idle_minutes:d} MINUTES
    """


def events_to_visits(views: DataFrame) -> DataFrame:
    """Convert each event to a single-event visit with the schema ``join_visits`` expects."""
    return views.selectExpr(
        "user_id",
        "event_timestamp AS started_at",
        "event_timestamp AS ended_at",
        "content_id",
        "date(event_timestamp) AS full_date",
        "1L AS event_count",
        "CAST(coalesce(watch_seconds, 0) AS DECIMAL(20,2)) AS total_watch_seconds",
    )


def compute_daily_spans(visits: DataFrame, margin_minutes: int = 0) -> DataFrame:
    """Return the earliest visit start (``opens``) and latest end (``closes``) per user and day.

    Each visit is padded by ``margin_minutes`` on both sides and counts for every day it overlaps.
    """
    margin = f"INTERVAL {margin_minutes:d} MINUTES"
    padded_bounds = (
        f"started_at - {margin} AS opens",
        f"ended_at + {margin} AS closes",
    )
    return (
        visits.selectExpr("user_id", *padded_bounds)
        .selectExpr("*", "explode(sequence(date(opens), date(closes))) AS full_date")
        .groupBy(*exprs(*skew_join_grouping_key("user_id")), "full_date")
        .agg(*exprs("min(opens) AS opens", "max(closes) AS closes"))
        .select("user_id", "full_date", "opens", "closes")
    )


def filter_overlapping_visits(visit_titles: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep rows whose visit overlaps the ``compute_daily_spans`` span for the same user and day."""
    joined = visit_titles.join(spans, ["user_id", "full_date"])
    return joined.filter("ended_at >= opens AND started_at <= closes").select(
        *visit_titles.columns
    )


def join_visits(visit_titles: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Merge each user's visits that overlap or are at most ``idle_minutes`` apart.

    A visit is a session across titles. It has one row per title and day in both the input and the
    output, so distinct titles can still be counted and each day includes all of its visits.
    """
    # Visits that start in the same slot are within the idle timeout, so they always merge.
    slotted = visit_titles.selectExpr(
        "*", f"{time_bucket_start('started_at', idle_minutes)} AS slot"
    )
    slots = slotted.groupBy("user_id", "slot").agg(
        *exprs("min(started_at) AS opened_at", "max(ended_at) AS closed_at")
    )
    window = "PARTITION BY user_id ORDER BY slot"
    prev_end = f"max(closed_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    continues = f"opened_at <= {prev_end} + INTERVAL {idle_minutes:d} MINUTES"
    visit_bounds = (
        slots.selectExpr("*", f"IF({continues}, NULL, opened_at) AS fresh_start")
        .selectExpr("*", f"max(fresh_start) OVER ({window}) AS started_at")
        .selectExpr(
            "user_id",
            "slot",
            "started_at",
            "max(closed_at) OVER (PARTITION BY user_id, started_at) AS ended_at",
        )
    )
    return (
        slotted.drop("started_at", "ended_at")
        .join(visit_bounds, ["user_id", "slot"])
        .groupBy("user_id", "started_at", "ended_at", "content_id", "full_date")
        .agg(
            *exprs(
                "sum(event_count) AS event_count",
                f"{total_seconds('total_watch_seconds')} AS total_watch_seconds",
            )
        )
    )


def aggregate_visits(visit_titles: DataFrame) -> DataFrame:
    """Aggregate the per-title, per-day rows to one row per visit."""
    return visit_titles.groupBy("user_id", "started_at", "ended_at").agg(
        *exprs(
            "sum(event_count) AS event_count",
            "count(DISTINCT content_id) AS title_count",
            f"{total_seconds('total_watch_seconds')} AS total_watch_seconds",
        )
    )
