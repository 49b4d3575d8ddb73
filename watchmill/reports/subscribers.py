"""Subscriber reports for support and retention teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.measures import total_seconds_or_zero
from watchmill.functions.sql import exprs
from watchmill.operators.marts import lifetime_engagement
from watchmill.toolkit.frames import filter_by_values, with_global_aggregates
from watchmill.toolkit.ranking import (
    latest_days_per_key,
    paginate,
    force_shuffle_key,
    top_per_key,
)

PROFILE_COLUMNS = ("subscription_type", "region", "device")
RECENT_DAYS = 30
RECENT_ITEMS = 5
PAGE_SIZE = 50
HEALTHY_MIN_SCORE = 67
AT_RISK_MIN_SCORE = 34


def build_profiles(
    users: DataFrame,
    subscriptions: DataFrame,
    engagement: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Build one row per user: latest subscription, ``lifetime_engagement``, inactivity and tickets.

    A subscription with a null start date sorts as the oldest here, unlike in the churn features.
    """
    latest_subscriptions = subscriptions.groupBy("user_id").agg(
        *exprs("max(struct(start_date, subscription_id, plan, status)) AS newest")
    )
    ticket_stats = tickets.groupBy("user_id").agg(
        *exprs("count(*) AS total_tickets", "max(created_at) AS latest_ticket_at")
    )
    profiles = users
    for user_stats in (latest_subscriptions, engagement, ticket_stats):
        profiles = profiles.join(user_stats, "user_id", "left")
    return with_global_aggregates(
        profiles, engagement, last_day="max(last_active_date)"
    ).selectExpr(
        "user_id",
        *PROFILE_COLUMNS,
        "newest.subscription_id",
        "newest.plan",
        "newest.status",
        "newest.start_date",
        "coalesce(total_watch_seconds, 0) AS total_watch_seconds",
        "coalesce(session_count, 0) AS session_count",
        "avg_completion_rate",
        "last_active_date",
        "datediff(last_day, last_active_date) AS days_since_last_active",
        "coalesce(total_tickets, 0) AS total_tickets",
        "latest_ticket_at",
    )


def compute_health_scores(users: DataFrame, scores: DataFrame) -> DataFrame:
    """Convert each user's churn risk to a 0-100 health score and label, both null if unscored."""
    label = f"""
        CASE WHEN health_score >= {HEALTHY_MIN_SCORE} THEN 'healthy'
             WHEN health_score >= {AT_RISK_MIN_SCORE} THEN 'at_risk'
             WHEN is_scored THEN 'critical' END
    """
    return (
        users.select("user_id")
        .join(scores, "user_id", "left")
        .selectExpr(
            "user_id",
            "churn_probability IS NOT NULL AS is_scored",
            "churn_probability",
            "risk_tier",
            "int(bround(100 * (1 - CAST(churn_probability AS DECIMAL(6,5))))) AS health_score",
        )
        .selectExpr("*", f"{label} AS health_label")
    )


def churn_risk_list(
    users: DataFrame,
    scores: DataFrame,
    tier: str | None = None,
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of subscribers with their profile and scores, highest churn risk first."""
    filtered = filter_by_values(scores, risk_tier=tier)
    page = paginate(filtered, [F.desc("churn_probability"), "user_id"], limit, offset)
    return page.join(users, "user_id").selectExpr(
        "list_position",
        "user_id",
        *PROFILE_COLUMNS,
        *scores.drop("user_id").columns,
        "total_matches",
    )


def recent_activity(engagement_mart: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return watch time and event counts for each user's latest ``days`` active days."""
    daily = engagement_mart.select(
        "user_id", "full_date", "total_watch_seconds", "session_count"
    )
    return latest_days_per_key(daily, "user_id", days)


def recent_tickets(tickets: DataFrame, limit: int = RECENT_ITEMS) -> DataFrame:
    """Return the latest support tickets for each user."""
    order = "created_at DESC, ticket_id"
    latest = top_per_key(
        tickets, force_shuffle_key("user_id"), order, limit, "recency_rank"
    )
    return latest.selectExpr(
        "user_id", "recency_rank", "ticket_id", "issue_type", "created_at"
    )


def related_alerts(
    users: DataFrame, alerts: DataFrame, limit: int = RECENT_ITEMS
) -> DataFrame:
    """Return the latest alerts that reference each user, regardless of type or status."""
    alert_cols = ("alert_type", "severity", "status", "trigger_reason")
    keyed_alerts = alerts.withColumnRenamed("related_entity", "user_id")
    return (
        top_per_key(keyed_alerts, ["user_id"], "alert_id DESC", limit, "recency_rank")
        .join(users, "user_id", "left_semi")
        .selectExpr("user_id", "alert_id", "recency_rank", *alert_cols)
    )


def summarize_segments(users: DataFrame, engagement_mart: DataFrame) -> DataFrame:
    """Aggregate engagement by subscription type, region and device, including inactive users."""
    return (
        users.join(lifetime_engagement(engagement_mart), "user_id", "left")
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS user_count",
                "count(active_days) AS active_users",
                "coalesce(sum(active_days), 0) AS active_user_days",
                f"{total_seconds_or_zero('total_watch_seconds')} AS total_watch_seconds",
                "coalesce(sum(session_count), 0) AS session_count",
                """try_divide(sum(avg_completion_rate * rated_days), sum(rated_days))
                AS avg_completion_rate""",
            )
        )
        .selectExpr(
            "*", "double(total_watch_seconds) / user_count AS watch_seconds_per_user"
        )
    )
