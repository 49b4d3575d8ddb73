"""Queries for anomaly detection on daily time series and watch-time forecasting."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs import models, warehouse
from watchmill.jobs.marts import build_marts
from watchmill.models import anomalies, anomaly_review, forecasting, seasonality
from watchmill.operators.marts import daily_title_views
from watchmill.operators.star import EVENT_FACTS
from watchmill.plans.landed import Landed
from watchmill.sources.landing import Landing
from watchmill.sources.store import Store
from watchmill.toolkit.scratch import materialize


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three detectors on stored marts and facts, and union their output tables."""
    store = Store.temporary(spark)
    warehouse.load_landed(Landing(spark, folder), store, EVENT_FACTS)
    build_marts(store, ["mart_watch_time", "mart_ad_performance"])
    return anomalies.union_anomalies(models.detect_anomalies(store))


def engagement_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with watch time over two standard deviations below the prior seven-day mean."""
    return anomalies.engagement_drops(Landed.at(spark, folder).watch_time)


def ad_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a campaign's click-through or fill rate is outside its recent range."""
    detected = anomalies.ad_anomalies(Landed.at(spark, folder).ad_performance)
    rate_cols = ("actual_value", "expected_value")
    return detected.withColumns(
        {name: detected[name].cast("decimal(8,4)") for name in rate_cols}
    )


def content_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a title's views are over two standard deviations above its recent baseline."""
    return anomalies.content_surges(Landed.at(spark, folder).views)


def engagement_drop_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the genres, devices, regions and titles that contributed to each engagement drop."""
    landed = Landed.at(spark, folder)
    regions = landed.users.select("user_id", "region")
    return anomaly_review.rank_drop_drivers(
        landed.views_by_user.join(regions, "user_id")
    )


def anomaly_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate z-score thresholds on synthetic drops and surges injected into the real series."""
    landed = Landed.at(spark, folder)
    daily_views = materialize(daily_title_views(landed.views))
    series = anomaly_review.build_detector_series(daily_views, landed.ad_performance)
    scores = anomaly_review.evaluate_thresholds(series)
    return scores.withColumn("threshold", scores["threshold"].cast("decimal(2,1)"))


def watch_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast seven days of watch time from a linear trend fitted to the stored mart."""
    store = Store.temporary(spark)
    store.replace("mart_watch_time", Landed.at(spark, folder).watch_time)
    return models.forecast_watch_time(store).drop("generated_at")


def forecast_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the last two weeks of watch time and the forecast into one series for charting."""
    history = materialize(Landed.at(spark, folder).daily_watch_time)
    return forecasting.union_with_history(history, forecasting.linear_forecast(history))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the linear forecast against actuals, using each past day as the forecast origin."""
    return forecasting.backtest(materialize(Landed.at(spark, folder).daily_watch_time))


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast seven days of watch time from level, trend and weekday, with a 95% interval."""
    return seasonality.seasonal_forecast(Landed.at(spark, folder).daily_watch_time)


def seasonal_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily watch-time, title and campaign anomalies, adjusting for trend and weekday."""
    landed = Landed.at(spark, folder)
    daily_views = materialize(daily_title_views(landed.views))
    series = seasonality.build_monitored_series(daily_views, landed.ad_performance)
    return seasonality.detect_seasonal_anomalies(series)
