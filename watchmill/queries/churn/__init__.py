"""Queries for churn features, model training, scoring and evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs import models, warehouse
from watchmill.models import churn, evaluation
from watchmill.models.churn_features import build_churn_labels, stratified_split
from watchmill.operators.star import FACT_SUBSCRIPTION
from watchmill.plans.landed import Landed
from watchmill.queries.defaults import FIRST_RUN
from watchmill.reports import subscribers
from watchmill.sources.landing import Landing
from watchmill.sources.store import Store
from watchmill.toolkit.session import map_concurrently, run_concurrently


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime engagement, recency, profile, latest plan and churn label per subscriber."""
    return Landed.at(spark, folder).churn_features


def churn_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of subscribers, stratified by churn label."""
    labels = build_churn_labels(Landed.at(spark, folder).subscriptions)
    return stratified_split(labels.select("user_id", "churn"))


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on the training set and store each subscriber's churn probability and tier."""
    landed = Landed.at(spark, folder)
    store = Store.temporary(spark)
    run_concurrently(
        spark,
        lambda: store.replace("mart_engagement_daily", landed.engagement_daily),
        lambda: warehouse.load_landed(landed.landing, store, [FACT_SUBSCRIPTION]),
    )
    return models.score_churn(store).drop("probability", "features_used", "computed_at")


def churn_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the threshold that maximizes F1 on the test set, with its evaluation metrics."""
    return evaluation.evaluate(Landed.at(spark, folder).churn_scores)


def churn_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return coefficients fitted on all subscribers; a positive weight means higher churn risk."""
    return churn.fit(Landed.at(spark, folder).churn_features)


def churn_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the precision-recall curve of the baseline predictor, days of inactivity."""
    features = Landed.at(spark, folder).churn_features
    return evaluation.compute_threshold_curve(features, "days_since_last_active")


def churn_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscriber's score and the observed test set churn rate for similar scores."""
    scores = Landed.at(spark, folder).churn_scores
    return evaluation.calibrate(
        scores.select("user_id", "churn", "is_test", "churn_probability")
    )


def churn_campaign_targets(
    spark: SparkSession,
    folder: str,
    min_precision: float = 0.7,
    top_percent: float = 10,
) -> DataFrame:
    """Select subscribers to contact by minimum test set precision or by top percent of scores."""
    scores = Landed.at(spark, folder).churn_scores
    scores = scores.select("user_id", "churn", "is_test", "churn_probability")
    return evaluation.select_campaign_targets(scores, min_precision, top_percent)


def churn_out_of_time(
    spark: SparkSession, folder: str, trained_on: date = FIRST_RUN
) -> DataFrame:
    """Score current subscribers with a stored model trained only on data before ``trained_on``."""
    historical, current = _build_feature_snapshots(Landing(spark, folder), trained_on)
    scored = models.validate_out_of_time(Store.temporary(spark), historical, current)
    return scored.select("user_id", "churn", "is_new", "churn_probability", "risk_tier")


def churn_out_of_time_evaluation(
    spark: SparkSession, folder: str, trained_on: date = FIRST_RUN
) -> DataFrame:
    """Evaluate a model trained on data before ``trained_on`` against users who subscribed since."""
    store = Store.temporary(spark)
    models.validate_out_of_time(
        store, *_build_feature_snapshots(Landing(spark, folder), trained_on)
    )
    return store.read("churn_evaluation").drop("computed_at")


def churn_score_drift(
    spark: SparkSession, folder: str, trained_on: date = FIRST_RUN
) -> DataFrame:
    """Compare a model's score distribution at training time with its current distribution."""
    historical, current = _build_feature_snapshots(Landing(spark, folder), trained_on)
    model = churn.fit(historical)
    return evaluation.compute_score_drift(
        churn.score(historical, model), churn.score(current, model)
    )


def churn_risk_list(
    spark: SparkSession,
    folder: str,
    tier: str | None = "high",
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the subscribers most likely to churn, with their profiles."""
    landed = Landed.at(spark, folder)
    scores = landed.churn_scores.select("user_id", "churn_probability", "risk_tier")
    return subscribers.churn_risk_list(landed.users, scores, tier, limit, offset)


def subscriber_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's health score (0 to 100) and label, derived from churn risk."""
    landed = Landed.at(spark, folder)
    return subscribers.compute_health_scores(landed.users, landed.churn_scores)


def _build_feature_snapshots(landing: Landing, cutoff_date: date) -> list[DataFrame]:
    snapshots = (Landed(landing.before(cutoff_date)), Landed(landing))
    return map_concurrently(
        landing.spark, lambda landed: landed.churn_features, snapshots
    )
