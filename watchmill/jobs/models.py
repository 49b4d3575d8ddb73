"""Run the models on the mart and warehouse tables and overwrite their output tables."""

import logging

from pyspark.sql import DataFrame

from watchmill.models import anomalies, churn, evaluation, forecasting
from watchmill.models.churn_features import FEATURES, churn_features, stratified_split
from watchmill.operators.marts import daily_watch_time
from watchmill.operators.star import (
    DIM_CONTENT,
    DIM_USER,
    FACT_SUBSCRIPTION,
    FACT_VIEW,
    resolve_surrogate_keys,
    with_shuffle_join_hint,
)
from watchmill.plans.stored import read_fact
from watchmill.sources.store import Store
from watchmill.toolkit.scratch import materialize
from watchmill.toolkit.session import map_concurrently, run_concurrently

logger = logging.getLogger(__name__)


def detect_anomalies(store: Store) -> dict[str, DataFrame]:
    """Overwrite each detector's table, even with an empty result, and return the anomalies."""
    anomalies_by_table = anomalies.findings(
        store.read("mart_watch_time"),
        store.read("mart_ad_performance"),
        read_fact(store, FACT_VIEW, DIM_CONTENT),
    )
    return store_findings(store, anomalies_by_table)


def store_findings(store: Store, found: dict[str, DataFrame]) -> dict[str, DataFrame]:
    stored_dfs = map_concurrently(
        store.spark, lambda name: store.replace(name, found[name]), found
    )
    return dict(zip(found, stored_dfs, strict=True))


def forecast_watch_time(store: Store) -> DataFrame:
    """Overwrite the watch-time forecast table and return it."""
    forecast_df = forecasting.linear_forecast(
        daily_watch_time(store.read("mart_watch_time"))
    )
    return store.replace("watch_time_forecast", forecast_df)


def read_churn_features(store: Store) -> DataFrame:
    return churn_features(
        store.read("dim_user"),
        resolve_surrogate_keys(
            store.read(FACT_SUBSCRIPTION.name),
            [DIM_USER],
            with_shuffle_join_hint(store.read, DIM_USER),
        ),
        store.read("mart_engagement_daily"),
    )


def score_churn(store: Store) -> DataFrame:
    """Fit the churn model, overwrite its coefficients, metrics and scores, and return the scores.

    If the model cannot be fitted, all three tables are left unchanged.
    """
    features_df = materialize(stratified_split(read_churn_features(store)))
    model_df = churn.fit(features_df.filter("NOT is_test"))
    scores_df, _ = run_concurrently(
        store.spark,
        lambda: store_scores(store, churn.score(features_df, model_df)),
        lambda: store.replace("churn_model", model_df),
    )
    store_evaluation(store, scores_df)
    return scores_df


def store_scores(store: Store, scores_df: DataFrame) -> DataFrame:
    output_df = scores_df.selectExpr(
        "*", f"struct({', '.join(FEATURES)}) AS features_used"
    )
    return store.replace("churn_risk_scores", output_df)


def store_evaluation(
    store: Store, scores_df: DataFrame, held_out: str = "is_test"
) -> None:
    """Write and log evaluation metrics for users matching the ``held_out`` predicate."""
    metrics = store.replace(
        "churn_evaluation", evaluation.evaluate(scores_df, held_out)
    ).first()
    logger.info("churn model on users where %s: %s", held_out, metrics.asDict())


def validate_out_of_time(
    store: Store, earlier: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Fit and store a model on the ``earlier`` features, then use it to score ``current_df``.

    The model is evaluated on users absent from ``earlier``, who are flagged with ``is_new``.
    """
    model_df = store.replace("churn_model", churn.fit(earlier))
    joined_df = current_df.join(
        earlier.selectExpr("user_id", "true AS was_seen"), "user_id", "left"
    )
    features_df = joined_df.selectExpr(
        "* EXCEPT (was_seen)", "was_seen IS NULL AS is_new"
    )
    scores_df = materialize(churn.score(features_df, model_df))
    store_evaluation(store, scores_df, held_out="is_new")
    return scores_df
