"""Real-time audience reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs, literal
from watchmill.functions.times import seconds_between
from watchmill.toolkit.frames import with_global_aggregates
from watchmill.toolkit.ranking import top_rows

WINDOW_MINUTES = 60
FEED_LENGTH = 30


def get_live_audience(
    views: DataFrame,
    now: datetime,
    window_minutes: int = WINDOW_MINUTES,
    viewer: str = "user_id",
) -> DataFrame:
    """Return one row of viewer and event counts, looking back from ``now`` and the latest event.

    Counts relative to the latest event remain meaningful when only historical data is loaded;
    ``is_live`` indicates which set to use.
    """
    in_current_window = _time_window_predicate(literal(now), window_minutes)
    in_latest_window = _time_window_predicate("latest", window_minutes)
    viewers = (
        with_global_aggregates(views, views, latest="max(event_timestamp)")
        .filter(
            _time_window_predicate(f"least(latest, {literal(now)})", window_minutes)
        )
        .groupBy(viewer)
        .agg(
            *exprs(
                f"count_if({in_current_window}) AS since_now",
                f"count_if({in_latest_window}) AS since_latest",
                "max(event_timestamp) AS last_seen",
            )
        )
    )
    lag_minutes = f"double({seconds_between('max(last_seen)', literal(now))}) / 60"
    return viewers.selectExpr(
        f"{window_minutes:d} AS window_minutes",
        "count_if(since_now > 0) AS users_now",
        "coalesce(sum(since_now), 0) AS events_now",
        "max(last_seen) AS latest_event_at",
        f"{lag_minutes} AS minutes_since_latest_event",
        f"coalesce({lag_minutes} <= {window_minutes:d}, false) AS is_live",
        "count_if(since_latest > 0) AS users_before_latest",
        "coalesce(sum(since_latest), 0) AS events_before_latest",
    )


def audience_by_device(
    views: DataFrame,
    users: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    viewer: str = "user_id",
) -> DataFrame:
    """Count distinct viewers per device in the window ending at the latest event."""
    with_latest = with_global_aggregates(views, views, latest="max(event_timestamp)")
    viewers = (
        with_latest.filter(_time_window_predicate("latest", window_minutes))
        .select(viewer)
        .distinct()
    )
    return (
        viewers.join(users, viewer)
        .groupBy(*exprs("device AS device_name"))
        .agg(*exprs("count(*) AS user_count"))
    )


def live_feed(
    views: DataFrame,
    ads: DataFrame,
    limit: int = FEED_LENGTH,
    passthrough_cols: tuple[str, ...] = ("user_id", "content_id"),
) -> DataFrame:
    """Return the latest view and ad events as one feed, including ``passthrough_cols``."""
    common_cols = ("event_timestamp", *passthrough_cols)
    ad_detail_expr = """
        CASE WHEN click = 1 THEN 'click' WHEN impression = 1 THEN 'impression' ELSE 'no_fill' END
    """
    view_events = views.selectExpr(
        "'view' AS kind", "event_id AS event_key", *common_cols, "event_type AS detail"
    )
    ad_events = ads.selectExpr(
        "'ad' AS kind",
        "ad_event_id AS event_key",
        *common_cols,
        f"{ad_detail_expr} AS detail",
    )
    newest_first = [F.desc("event_timestamp"), "kind", "event_key"]
    feed = top_rows(
        view_events.unionByName(ad_events), newest_first, limit, "feed_position"
    )
    return feed.selectExpr("feed_position", "* EXCEPT (feed_position)")


def _time_window_predicate(end_expr: str, minutes: int) -> str:
    return f"event_timestamp >= {end_expr} - INTERVAL {minutes:d} MINUTES"
