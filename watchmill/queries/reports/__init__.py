"""Queries for audience, content, campaign, subscriber and executive reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchmill.models.anomalies import content_surges
from watchmill.operators import marts
from watchmill.operators.star import EVENT_FACTS, FACT_VIEW
from watchmill.plans.landed import Landed
from watchmill.queries.defaults import NOW
from watchmill.reports import audience, business, content, subscribers
from watchmill.sources.schemas import SUPPORT
from watchmill.toolkit.scratch import materialize
from watchmill.toolkit.session import map_concurrently


def audience_live(
    spark: SparkSession, folder: str, now: datetime = NOW, window_minutes: int = 60
) -> DataFrame:
    """Count recent viewers and events across batch and streamed data, with a freshness flag."""
    return audience.get_live_audience(
        _materialize_view_times(Landed.at(spark, folder)), now, window_minutes
    )


def audience_by_device(
    spark: SparkSession, folder: str, window_minutes: int = 60
) -> DataFrame:
    """Count distinct viewers per device in the window ending at the latest event."""
    landed = Landed.at(spark, folder)
    return audience.audience_by_device(
        _materialize_view_times(landed), landed.users, window_minutes
    )


def live_feed(spark: SparkSession, folder: str, limit: int = 30) -> DataFrame:
    """Return the latest view and ad events across batch and streamed data."""
    views, ads = map_concurrently(
        spark, Landed.at(spark, folder).events_so_far, EVENT_FACTS
    )
    return audience.live_feed(views, ads, limit)


def content_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watch-time rank and completion rate of each watched title."""
    return content.build_scorecard(Landed.at(spark, folder).views)


def content_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's views and watch time for its last 30 days with views."""
    return content.compute_daily_trend(Landed.at(spark, folder).views)


def top_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most watched titles, overall and per genre."""
    return content.get_top_titles(
        marts.content_performance(Landed.at(spark, folder).views)
    )


def recommendation_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return popularity, completion and surge signals per title for recommenders and editors."""
    views = Landed.at(spark, folder, share_views=True).views
    completion = marts.completion_rate(views)
    return content.recommendation_signals(views, completion, content_surges(views))


def exposure_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly view share by genre, language and new release to monitor popularity bias."""
    return content.exposure_share(Landed.at(spark, folder).views)


def subscriber_360(spark: SparkSession, folder: str) -> DataFrame:
    """Build user profiles with latest subscription, lifetime engagement, inactivity and tickets."""
    landed = Landed.at(spark, folder)
    engagement = materialize(marts.lifetime_engagement(landed.engagement_daily))
    tickets = landed.cleaned(SUPPORT)
    return subscribers.build_profiles(
        landed.users, landed.subscriptions, engagement, tickets
    )


def recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's watch time and event counts for their last 30 active days."""
    return subscribers.recent_activity(Landed.at(spark, folder).engagement_daily)


def recent_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's five most recent support tickets."""
    return subscribers.recent_tickets(Landed.at(spark, folder).cleaned(SUPPORT))


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize engagement by subscription type, region and device."""
    landed = Landed.at(spark, folder)
    return subscribers.summarize_segments(landed.users, landed.engagement_daily)


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each campaign's all-time delivery, rates and estimated revenue."""
    return business.campaign_summary(Landed.at(spark, folder).ad_performance)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return headline metrics for viewing, subscriptions, ads and open alerts."""
    landed = Landed.at(spark, folder)
    daily_views = materialize(business.aggregate_daily_user_views(landed.views_by_user))
    input_marts = {
        "mart_completion_rate": daily_views,
        "mart_retention": marts.retention(daily_views),
        "mart_ad_performance": landed.ad_performance,
    }
    alerts = landed.landing.alerts()
    return business.compute_headline_metrics(
        daily_views, input_marts, landed.subscriptions, alerts
    )


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return dashboard chart data for the watch-time trend, subscriber growth and top genres."""
    landed = Landed.at(spark, folder)
    growth = marts.subscriber_growth(landed.subscriptions)
    return business.build_chart_data(materialize(landed.watch_time), growth)


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize churn tiers, open alerts, anomalies, highest-risk subscribers and overall risk."""
    landed = Landed.at(spark, folder, share_views=True)
    return business.risk_summary(
        landed.churn_scores, landed.landing.alerts(), landed.findings
    )


def _materialize_view_times(landed: Landed) -> DataFrame:
    """Materialize the user ID and timestamp of each view.

    The result is read twice: once to find the latest event and once to compute the counts.
    """
    return materialize(
        landed.events_so_far(FACT_VIEW).select("user_id", "event_timestamp")
    )
