"""Check queries that have no SQL equivalent against brute-force results on the sample data."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.exact_churn import exact_probabilities
from tests.support import query_expected_rows, collect_rows
from watchmill.models.anomalies import DETECTORS
from watchmill.plans.landed import Landed
from watchmill.queries import alerts, churn, marts, reports, runs
from watchmill.queries.defaults import FIRST_RUN
from watchmill.sources.landing import Landing
from watchmill.toolkit.session import map_concurrently

QUERIES = (
    churn.churn_split,
    churn.churn_risk_scores,
    churn.churn_model_evaluation,
    churn.churn_model_coefficients,
    churn.churn_calibration,
    churn.churn_out_of_time,
    churn.churn_out_of_time_evaluation,
    churn.churn_score_drift,
    churn.churn_risk_list,
    churn.subscriber_health,
    alerts.churn_risk_alerts,
    alerts.decision_engine,
    reports.risk_summary,
    marts.approx_active_users,
    marts.approx_content_viewers,
    runs.quality_gate_violations,
)


@pytest.fixture(scope="module")
def results(spark, sample) -> dict[str, pd.DataFrame]:
    tables = map_concurrently(
        spark, lambda query: pd.DataFrame(collect_rows(query(spark, sample))), QUERIES
    )
    return {query.__name__: table for query, table in zip(QUERIES, tables, strict=True)}


@pytest.fixture(scope="module")
def features(sample) -> pd.DataFrame:
    return pd.DataFrame(query_expected_rows(sample, "churn_features"))


@pytest.fixture(scope="module")
def earlier_features(spark, sample) -> pd.DataFrame:
    return Landed(Landing(spark, sample).before(FIRST_RUN)).churn_features.toPandas()


@pytest.fixture(scope="module")
def scores(results, features) -> pd.DataFrame:
    """Stored scores joined to their features, sorted by descending churn probability."""
    users = features.merge(results["churn_risk_scores"], how="outer")
    return users.sort_values(["churn_probability", "user_id"], ascending=[False, True])


def roc_auc(users: pd.DataFrame) -> float:
    churned_scores, retained_scores = (
        users.churn_probability[users.churn == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2


def test_scoring_model_is_fit_on_training_split_only(results, scores):
    expected = exact_probabilities(scores[~scores.is_test], scores)
    assert scores.churn_probability.to_numpy() == pytest.approx(expected, abs=1e-3)
    assert len(results["churn_split"].merge(scores)) == len(scores)


def test_evaluation_and_calibration_are_consistent_with_scores(results, scores):
    test_users = scores[scores.is_test]
    metrics = results["churn_model_evaluation"].iloc[0]
    predicted_positives = test_users[
        test_users.churn_probability >= round(metrics.threshold, 5)
    ]
    assert (metrics.tp, metrics.tp + metrics.fp) == (
        predicted_positives.churn.sum(),
        len(predicted_positives),
    )
    assert metrics.roc_auc == pytest.approx(roc_auc(test_users))

    calibrated = scores.merge(results["churn_calibration"])
    assert len(calibrated) == len(scores)
    assert calibrated.calibrated_probability.is_monotonic_decreasing
    mean_probability = calibrated.calibrated_probability[calibrated.is_test].mean()
    assert mean_probability == pytest.approx(test_users.churn.mean())


def test_published_coefficients_reproduce_exact_probabilities(results, features):
    margin = np.zeros(len(features))
    for term in results["churn_model_coefficients"].itertuples():
        if term.feature == "intercept":
            value = 1
        elif np.isnan(term.center):
            value = features[term.feature] == term.category
        else:
            value = (features[term.feature].astype(float) - term.center) / term.spread
        margin += term.coefficient * np.asarray(value)
    expected = exact_probabilities(features, features)
    assert 1 / (1 + np.exp(-margin)) == pytest.approx(expected, abs=1e-3)


def test_out_of_time_model_has_no_future_data_leakage(
    results, features, earlier_features
):
    users = features.merge(results["churn_out_of_time"], how="outer")
    assert list(users.is_new) == list(~users.user_id.isin(earlier_features.user_id))
    expected = exact_probabilities(earlier_features, users)
    assert users.churn_probability.to_numpy() == pytest.approx(expected, abs=1e-3)
    metrics = results["churn_out_of_time_evaluation"].iloc[0]
    assert metrics.roc_auc == pytest.approx(roc_auc(users[users.is_new]))


def test_drift_scores_both_snapshots_with_earlier_model(
    results, features, earlier_features
):
    drift = results["churn_score_drift"].sort_values("score_band")
    for users, counts in (
        (earlier_features, drift.earlier_users),
        (features, drift.current_users),
    ):
        probabilities = exact_probabilities(earlier_features, users)
        assert list(counts) == list(
            np.histogram(probabilities, bins=10, range=(0, 1))[0]
        )


def test_risk_list_and_subscriber_health_match_scores(results, scores, sample):
    high_risk = scores[scores.risk_tier == "high"]
    risk_list = results["churn_risk_list"].sort_values("list_position")
    assert list(risk_list.user_id) == list(high_risk.user_id[:50])
    assert set(risk_list.total_matches) == {len(high_risk)}

    health = results["subscriber_health"].set_index("user_id")
    assert len(health) == len(query_expected_rows(sample, "clean_users"))
    assert dict(health.health_score[health.is_scored]) == {
        user.user_id: round(100 - 100 * Decimal(str(user.churn_probability)))
        for user in scores.itertuples()
    }


def test_stored_alerts_match_all_four_rules_in_order(results, scores, sample):
    retention = results["churn_risk_alerts"].sort_values("rule_rank")
    assert list(retention.related_entity) == list(
        scores.user_id[scores.risk_tier == "high"][:20]
    )

    drops, ads, surges = (
        pd.DataFrame(query_expected_rows(sample, f"{rule}_alerts")).sort_values(
            "rule_rank"
        )
        for rule in ("engagement_drop", "ad_anomaly", "content_surge")
    )
    expected = pd.concat([drops, ads, retention, surges])
    actual = results["decision_engine"].sort_values("alert_id")
    assert actual[expected.columns].to_dict("records") == expected.to_dict("records")


def test_risk_summary_counts_tiers_alerts_and_anomalies(results, scores, sample):
    open_alerts = pd.read_parquet(f"{sample}/stored_alerts.parquet").query(
        "status == 'open'"
    )
    sections = results["risk_summary"].set_index("item").groupby("section").amount
    assert {section: dict(amounts) for section, amounts in sections} == {
        "churn_tier": Counter(scores.risk_tier),
        "open_alerts": Counter(open_alerts.alert_type + "/" + open_alerts.severity),
        "anomalies": {
            detector: len(query_expected_rows(sample, detector))
            for detector in DETECTORS
        },
        "top_user": dict(scores.set_index("user_id").churn_probability[:5]),
    }


def test_low_cardinality_estimates_are_within_one_of_exact_counts(results, sample):
    exact_counts = {
        row["full_date"]: row["active_users"]
        for row in query_expected_rows(sample, "mart_retention")
    }
    estimated_counts = results["approx_active_users"].set_index("full_date").daily_users
    assert dict(estimated_counts) == pytest.approx(exact_counts, abs=1)

    titles = pd.DataFrame(
        query_expected_rows(sample, "mart_content_performance")
    ).set_index("content_id")
    estimates = (
        results["approx_content_viewers"].query("grain == 'title'").set_index("member")
    )
    assert dict(estimates.unique_viewers) == pytest.approx(
        dict(titles.unique_viewers), abs=1
    )
