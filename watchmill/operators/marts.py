"""The seven KPI marts.

``views`` are view events enriched with ``full_date`` and the user and title attributes that the
mart groups by. Events are always aggregated before window functions run, so each window partition
holds one row per day regardless of event volume.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from watchmill.functions.measures import (
    ad_yield,
    completion_ratio,
    rounded_rate,
    total_seconds,
    total_seconds_or_zero,
)
from watchmill.functions.sql import exprs, alias_exprs
from watchmill.functions.times import date_key

# The sources have no revenue data, so it is estimated from this price per thousand impressions.
ASSUMED_CPM_USD = Decimal("2.00")


def with_day(events: DataFrame) -> DataFrame:
    return events.selectExpr("*", "date(event_timestamp) AS full_date")


def watch_time(views: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Aggregate watch time per day, genre and device, excluding views with null watch time.

    ``earlier`` holds existing mart rows that predate ``views``. They are included in the result and
    provide the baseline for the first new day of each genre and device.
    """
    daily_df = (
        views.filter("watch_seconds IS NOT NULL")
        .groupBy("full_date", "genre", "device_name")
        .agg(
            *exprs(
                f"{total_seconds('watch_seconds')} AS total_watch_seconds",
                "count(*) AS view_count",
            )
        )
    )
    if earlier is not None:
        daily_df = daily_df.unionByName(earlier.select(*daily_df.columns))
    delta_expr = _delta_from_previous(
        "total_watch_seconds", "PARTITION BY genre, device_name"
    )
    return daily_df.selectExpr(
        "*",
        "double(total_watch_seconds) / view_count AS avg_watch_seconds",
        f"CAST({delta_expr} AS DECIMAL(20,2)) AS change_vs_prev_day",
    )


def completion_rate(views: DataFrame) -> DataFrame:
    """Compute the mean completion rate per day and genre, excluding views where it is unknown."""
    return (
        views.filter("watch_seconds IS NOT NULL AND duration_min > 0")
        .groupBy("full_date", "genre")
        .agg(
            *exprs(
                f"avg({completion_ratio()}) AS avg_completion_rate",
                "count(*) AS sample_size",
            )
        )
        .selectExpr(
            "*",
            f"{_delta_from_previous('avg_completion_rate', 'PARTITION BY genre')} AS change_vs_prev_day",
        )
    )


def retention(activity: DataFrame) -> DataFrame:
    """Count daily active users and those retained from the previous calendar day.

    ``activity`` must have ``user_id`` and ``full_date``. The rate's denominator is the user count
    of the most recent earlier day with activity, so the rate is 0 after a day with no users.
    """
    previous_date_expr = "lag(full_date) OVER (PARTITION BY user_id ORDER BY full_date)"
    rate_expr = rounded_rate(
        "retained_from_prev_day", "lag(active_users) OVER (ORDER BY full_date)"
    )
    return (
        activity.select("user_id", "full_date")
        .distinct()
        .selectExpr(
            "full_date", f"datediff(full_date, {previous_date_expr}) = 1 AS came_back"
        )
        .groupBy("full_date")
        .agg(
            *exprs(
                "count(*) AS active_users",
                "count_if(came_back) AS retained_from_prev_day",
            )
        )
        .selectExpr("*", f"{rate_expr} AS day_over_day_retention_rate")
    )


def subscriber_growth(subscriptions: DataFrame) -> DataFrame:
    """Count subscriptions per start date with a running total, excluding null start dates."""
    return (
        subscriptions.filter("start_date IS NOT NULL")
        .groupBy(*exprs("start_date AS full_date"))
        .agg(
            *exprs(
                "count(*) AS new_subscriptions",
                "count_if(status = 'active') AS new_active_subscriptions",
                "count_if(status = 'cancelled') AS new_cancelled_subscriptions",
            )
        )
        .selectExpr(
            "*",
            "sum(new_subscriptions) OVER (ORDER BY full_date) AS cumulative_subscriptions",
            f"{_delta_from_previous('new_subscriptions')} AS change_vs_prev_day",
        )
    )


def ad_performance(ads: DataFrame, cpm_usd: Decimal = ASSUMED_CPM_USD) -> DataFrame:
    """Compute ad delivery, rates and estimated revenue per day and campaign, ignoring null flags.

    If ``ads`` has a ``msg_no`` column, each row also records its streamed event count and last
    message number, so the stream can resume from that point.
    """
    stream_progress_exprs = [
        "count(msg_no) AS streamed_events",
        "max(msg_no) AS last_msg_no",
    ]
    return (
        ads.groupBy("full_date", "campaign_id")
        .agg(
            *exprs(
                "count(*) AS ad_opportunities",
                "sum(impression) AS impressions",
                "sum(click) AS clicks",
                *(stream_progress_exprs if "msg_no" in ads.columns else []),
            )
        )
        .selectExpr("*", *ad_yield(cpm_usd))
    )


def content_performance(
    views: DataFrame, viewer: str = "user_id", title_key: str | None = None
) -> DataFrame:
    """Aggregate views, watch time, distinct viewers and completions per watched title.

    Pass ``title_key`` for stored views, which are cheap to scan twice. Distinct viewers are then
    counted separately, which avoids shuffling sums and strings with every (title, viewer) pair.
    """
    if title_key is None:
        return title_totals(views, viewer).drop("completion_rate")
    views_by_title = views.groupBy(title_key)
    measures = _title_measures(viewer)
    viewer_counts = views_by_title.agg(
        *exprs(f"{measures.pop('unique_viewers')} AS unique_viewers")
    )
    return views_by_title.agg(*exprs(*alias_exprs(measures))).join(
        viewer_counts.hint("shuffle_hash"), title_key
    )


def title_totals(views: DataFrame, viewer: str = "user_id") -> DataFrame:
    """Compute the ``content_performance`` measures and mean completion rate per title in one pass."""
    return views.groupBy("content_id", "genre", "language").agg(
        *exprs(
            *alias_exprs(_title_measures(viewer)),
            f"avg({completion_ratio()}) AS completion_rate",
        )
    )


def engagement_daily(
    views: DataFrame, viewer: str = "user_id", unknown_watch_is_complete: bool = True
) -> DataFrame:
    """Aggregate watch time, event count and mean completion rate per user and day.

    ``session_count`` counts events; see ``sessions.sessionize_views`` for actual sessions. Events
    with null watch time count as fully watched if ``unknown_watch_is_complete`` is true, and are
    otherwise excluded from the mean.
    """
    completion_expr = completion_ratio("1D" if unknown_watch_is_complete else "NULL")
    daily_df = views.groupBy(viewer, "full_date").agg(
        *exprs(
            f"{total_seconds_or_zero('watch_seconds')} AS total_watch_seconds",
            "count(*) AS session_count",
            f"avg({completion_expr}) AS completion_rate",
        )
    )
    return daily_df.selectExpr(
        viewer,
        "full_date",
        f"{date_key('full_date')} AS date_key",
        "total_watch_seconds",
        "session_count",
        "completion_rate",
    )


def lifetime_engagement(engagement_mart: DataFrame) -> DataFrame:
    """Roll up the daily engagement mart to one row per user."""
    return engagement_mart.groupBy("user_id").agg(
        *exprs(
            f"{total_seconds('total_watch_seconds')} AS total_watch_seconds",
            "sum(session_count) AS session_count",
            "avg(completion_rate) AS avg_completion_rate",
            "count(completion_rate) AS rated_days",
            "count(*) AS active_days",
            "max(full_date) AS last_active_date",
        )
    )


def daily_watch_time(watch_time_mart: DataFrame) -> DataFrame:
    """Roll up the watch-time mart to one row per day."""
    return watch_time_mart.groupBy("full_date").agg(
        *exprs(
            f"{total_seconds('total_watch_seconds')} AS watch_seconds",
            "sum(view_count) AS view_count",
        )
    )


def daily_title_views(views: DataFrame) -> DataFrame:
    """Aggregate view count and watch time per title and day."""
    return views.groupBy("content_id", "full_date").agg(
        *exprs(
            "count(*) AS view_count",
            f"{total_seconds_or_zero('watch_seconds')} AS watch_seconds",
        )
    )


def _title_measures(viewer: str) -> dict[str, str]:
    return {
        "total_views": "count(*)",
        "total_watch_seconds": total_seconds("watch_seconds"),
        "avg_watch_seconds": "try_divide(double(sum(watch_seconds)), count(watch_seconds))",
        "unique_viewers": f"count(DISTINCT {viewer})",
        "completions": "count_if(event_type = 'complete')",
    }


def _delta_from_previous(measure: str, partition_clause: str = "") -> str:
    """Build an expression for the change from the partition's previous row, regardless of date gaps."""
    return f"{measure} - lag({measure}) OVER ({partition_clause} ORDER BY full_date)"
