from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tests.exact_churn import exact_probabilities
from tests.support import collect_by_key, column
from watchmill.jobs import models
from watchmill.models import churn, evaluation
from watchmill.models.churn_features import stratified_split
from watchmill.plans.landed import Landed
from watchmill.reports import subscribers

FEATURE_SCHEMA = """user_id STRING, total_watch_seconds DECIMAL(20,2), session_count BIGINT,
    avg_completion_rate DOUBLE, days_since_last_active INT, plan STRING, region STRING,
    device STRING, churn INT"""


@pytest.fixture(scope="module")
def features(frame):
    """Generate users with inactivity-driven churn, a constant feature and edge-case categories."""
    rng, rows = np.random.default_rng(6), []
    for i in range(603):
        days_inactive = int(rng.integers(60))
        plan = rng.choice(["Basic", "", "region=x"])
        device = rng.choice(["TV", "tv", "é,\n"])
        churned = int(rng.random() < days_inactive / 90 + 0.2 * (plan == "Basic"))
        watch_seconds = Decimal(int(rng.integers(10**6)))
        rows.append(
            (
                f"u{i}",
                watch_seconds,
                i % 9,
                0.1,
                days_inactive,
                plan,
                "x",
                device,
                churned,
            )
        )
    return frame(FEATURE_SCHEMA, rows)


def test_null_start_date_ranks_latest_and_no_views_defaults_to_999_days(landing_of):
    subscriptions = [
        ("s1", "u1", "Basic", "active", "2025-05-01"),
        ("s2", "u1", "Family", "expired", None),
        ("s10", "u1", "Gold", "active", None),
    ]
    landing = landing_of(users=[("u1",), ("u2",)], subscriptions=subscriptions)
    (user,) = Landed(landing).churn_features.collect()
    assert tuple(user) == ("u1", 0, 0, 0.0, 999, "Family", "Unknown", "Unknown", 1)


def test_split_is_stratified_and_deterministic_per_seed(features, many_tasks):
    def collect_test_set(df, **options):
        return set(stratified_split(df, **options).where("is_test").collect())

    test_set = collect_test_set(features)
    class_counts = Counter(column(features, "churn"))
    assert Counter(user.churn for user in test_set) == {
        k: round(n / 5) for k, n in class_counts.items()
    }
    assert collect_test_set(features.repartition(7)) == test_set
    assert len(collect_test_set(features, seed=1) & test_set) < len(test_set) / 2


def test_model_converges_to_optimum_and_ignores_unseen_categories(features):
    users_df = features.unionByName(
        features.limit(5).selectExpr("* EXCEPT (plan)", "'New' AS plan")
    )
    model = churn.fit(features)
    scored_pdf = churn.score(users_df, model).toPandas()

    expected = exact_probabilities(features.toPandas(), scored_pdf)
    assert scored_pdf.probability.to_numpy() == pytest.approx(expected, abs=1e-3)
    terms = collect_by_key(model, "feature", "category")
    assert len(terms) == 1 + 4 + 3 + 1 + 3
    assert terms["avg_completion_rate", ""].spread == 1
    assert terms["days_since_last_active", ""].coefficient > 0.5
    assert terms["plan", ""].user_count == features.where("plan = ''").count()


def test_single_class_training_raises_and_writes_no_tables(features, store):
    with pytest.raises(churn.UntrainableError):
        models.validate_out_of_time(store, features.where("churn = 1"), features)
    with pytest.raises(churn.UntrainableError):
        models.score_churn(store)
    assert (
        not store.table("churn_model").exists
        and not store.table("churn_risk_scores").exists
    )


@pytest.fixture(scope="module")
def scored(frame):
    rng = np.random.default_rng(7)
    scores = rng.integers(0, 41, 300) / 40
    rows = [(p, p, int(rng.random() < p), n % 3 == 0) for n, p in enumerate(scores)]
    return frame(
        "probability DOUBLE, churn_probability DOUBLE, churn INT, is_test BOOLEAN", rows
    )


def test_evaluation_metrics_match_brute_force(scored, many_tasks):
    test_pdf = scored.where("is_test").toPandas()
    positives, negatives = (
        test_pdf.probability[test_pdf.churn == label].to_numpy() for label in (1, 0)
    )

    def f1(threshold):
        return (
            2
            * sum(positives >= threshold)
            / (len(positives) + sum(test_pdf.probability >= threshold))
        )

    metrics = evaluation.evaluate(scored).first()
    assert metrics.threshold == max(sorted(test_pdf.probability), key=f1)
    assert metrics.f1 == pytest.approx(f1(metrics.threshold))
    assert (metrics.user_count, metrics.test_users) == (300, 100)
    assert metrics.tn == sum(negatives < metrics.threshold)
    assert metrics.roc_auc == pytest.approx(
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    )


def test_calibration_matches_isotonic_regression_on_test_set(scored, many_tasks):
    calibrated_pdf = (
        evaluation.calibrate(scored).toPandas().sort_values("churn_probability")
    )
    score_groups = calibrated_pdf[calibrated_pdf.is_test].groupby("churn_probability")
    churn_counts = score_groups.churn.sum().to_numpy()
    sizes = score_groups.size().to_numpy()

    def churn_rate(start, end):
        return churn_counts[start : end + 1].sum() / sizes[start : end + 1].sum()

    expected = [
        max(
            min(churn_rate(start, end) for end in range(i, len(sizes)))
            for start in range(i + 1)
        )
        for i in range(len(sizes))
    ]
    assert list(score_groups.calibrated_probability.first()) == pytest.approx(expected)
    assert calibrated_pdf.calibrated_probability.is_monotonic_increasing


def test_empty_test_set_returns_default_metrics_and_null_calibration(scored):
    train_df = scored.where("NOT is_test")
    assert evaluation.evaluate(train_df).first()[2:] == (
        0,
        0.5,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    )
    assert set(column(evaluation.calibrate(train_df), "calibrated_probability")) == {
        None
    }


def test_score_drift_returns_all_ten_bands_with_inclusive_lower_bounds(frame):
    baseline_df = frame(
        "churn_probability DOUBLE", [(0.0,), (0.29999,), (0.3,), (1.0,)]
    )
    bands = collect_by_key(
        evaluation.compute_score_drift(baseline_df, baseline_df.limit(1)), "score_band"
    )
    assert [bands[band].earlier_users for band in range(10)] == [
        1,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert bands[0][1:] == (4, 1, 1, 1, 0.25, 1.0, 0.75)


def test_risk_tiers_and_health_scores_at_boundaries(frame):
    cases = {
        0.33: ("low", 67, "healthy"),
        0.335: ("medium", 66, "at_risk"),
        0.66: ("medium", 34, "at_risk"),
        0.665: ("high", 34, "at_risk"),
        0.66501: ("high", 33, "critical"),
    }
    scores_df = frame(
        "user_id STRING, churn_probability DOUBLE", [(str(p), p) for p in cases]
    )
    tiered_df = scores_df.selectExpr(
        "*", f"{churn.risk_tier('churn_probability')} AS risk_tier"
    )
    users_df = frame("user_id STRING", [(str(p),) for p in (*cases, None)])
    health = collect_by_key(
        subscribers.compute_health_scores(users_df, tiered_df), "churn_probability"
    )
    assert {p: row[3:] for p, row in health.items()} == cases | {
        None: (None, None, None)
    }
