"""Queries for the KPI marts and other viewing aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchmill.functions.sql import literal
from watchmill.jobs import warehouse
from watchmill.jobs import marts as mart_jobs
from watchmill.operators import marts, sessions, sketches
from watchmill.plans.landed import Landed
from watchmill.queries.defaults import FIRST_RUN
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import VIEWS
from watchmill.sources.store import Store


def marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, build the seven marts and return control totals for each."""
    store = Store.temporary(spark)
    warehouse.load_landed(Landing(spark, folder), store, mart_jobs.MART_FACTS)
    mart_jobs.build_marts(store)
    return mart_jobs.describe(store)


def mart_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return watch time per day, genre and device, with the day-over-day change."""
    return Landed.at(spark, folder).watch_time


def mart_completion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average fraction of a title watched per view, by day and genre."""
    return marts.completion_rate(Landed.at(spark, folder).views)


def mart_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily active users and the day-over-day retention rate."""
    return marts.retention(Landed.at(spark, folder).views_by_user)


def mart_subscriber_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, active and cancelled subscriptions per start date, with a running total."""
    return marts.subscriber_growth(Landed.at(spark, folder).subscriptions)


def mart_ad_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return fill rate, click-through rate and estimated revenue per day and campaign."""
    return Landed.at(spark, folder).ad_performance


def mart_content_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return views, watch time, distinct viewers and completions per title."""
    return marts.content_performance(Landed.at(spark, folder).views)


def mart_engagement_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return watch time, event count and average completion rate per user and day."""
    return Landed.at(spark, folder).engagement_daily


def watch_time_lookback(
    spark: SparkSession, folder: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Build the watch-time mart as of ``first_run``, then refresh from the lookback date onward."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    start_date = mart_jobs.lookback_start(first_run)
    store.replace("mart_watch_time", Landed(landing.before(first_run)).watch_time)
    mart_jobs.refresh_watch_time(store, start_date, Landed(landing).views)
    refreshed = store.read("mart_watch_time")
    return refreshed.selectExpr(
        "*", f"full_date >= {literal(start_date)} AS recomputed"
    )


def viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's views, splitting on a title change or 30 minutes of inactivity."""
    return sessions.sessionize_views(Landed.at(spark, folder).cleaned(VIEWS))


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users."""
    return sketches.active_users(Landed.at(spark, folder).views)


def approx_content_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct viewers per title, per genre and overall."""
    return sketches.estimate_content_viewers(Landed.at(spark, folder).views)
