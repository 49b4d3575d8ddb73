from decimal import Decimal

import pytest

from tests.support import collect_by_key, day
from watchmill.models.anomaly_review import evaluate_thresholds
from watchmill.models.evaluation import select_campaign_targets
from watchmill.queries import models

PARENT_TABLES = {
    "users": [("u1", "Free", "North", "TV")],
    "content": [("t1", "Drama", "", "", "50"), ("t2", "Comedy", "", "", "50")],
}


def view(day_offset: int, content_id: str, seconds: int) -> tuple:
    return (
        f"{content_id}-{day_offset}",
        "u1",
        content_id,
        "play",
        str(seconds),
        f"{day(day_offset)} 12:00:00",
    )


def test_day_without_views_is_flagged_as_seasonal_anomaly(spark, landing_of):
    views = [view(n, "t1", 1000 + n * 37 % 50) for n in range(42) if n != 30]
    anomalies = models.seasonal_anomalies(
        spark, landing_of(**PARENT_TABLES, views=views).folder
    ).collect()
    flagged = [(row.series, row.detected_date, row.actual_value) for row in anomalies]
    assert flagged == [("watch_time", day(30), 0)]


def test_drop_drivers_use_preceding_days_with_data_as_baseline(spark, landing_of):
    views = [view(n, "t1", 1000 + n) for n in range(7)] + [view(9, "t2", 3)]
    drivers_df = models.engagement_drop_drivers(
        spark, landing_of(**PARENT_TABLES, views=views).folder
    )
    rows = collect_by_key(drivers_df, "facet", "facet_value")
    assert len(rows) == 6
    assert rows["region", "North"] == (day(9), "region", "North", 3, 1003, 1000, 1, 1)
    assert rows["title", "t1"][3:] == (0, 1003, 1003, 1.003, 1)
    assert rows["genre", "Comedy"][3:] == (3, 0, -3, -0.003, 2)


def test_thresholds_are_evaluated_against_injected_anomalies(frame):
    # The real surge on day 8 has a z-score of 2.9; the injected anomaly triples day 15.
    counts = [12 if n == 7 else 10 + n % 2 for n in range(16)]
    rows = [
        ("view_count", "t1", day(n + 1), Decimal(count))
        for n, count in enumerate(counts)
    ]
    series_df = frame(
        "metric STRING, entity STRING, full_date DATE, value DECIMAL(24,4)", rows
    )
    scores = collect_by_key(evaluate_thresholds(series_df), "metric", "threshold")
    assert len(scores) == 20 and scores["ctr", 2][2:] == (0, 0, 0, 0, 0, 0, True)
    assert scores["view_count", 2.5][2:] == (
        1,
        1,
        0,
        0.5,
        1,
        pytest.approx(2 / 3),
        False,
    )
    assert scores["view_count", 3][2:] == (1, 0, 0, 1, 1, 1, True)


def test_campaign_uses_lowest_qualifying_threshold_even_if_higher_one_fails(frame):
    users = [
        ("a", 0, True, 0.9),
        ("b", 1, True, 0.8),
        ("c", 1, True, 0.8),
        ("d", 1, True, 0.6),
    ]
    users += [("e", 0, False, 0.6), ("f", 0, True, 0.4), ("g", 1, True, 0.3)]
    scored_df = frame(
        "user_id STRING, churn INT, is_test BOOLEAN, churn_probability DOUBLE", users
    )
    rows = select_campaign_targets(scored_df, 0.7, 15).orderBy("risk_rank").collect()
    assert {row[4:7] for row in rows} == {(0.6, 0.75, 0.75)}
    assert [row.user_id for row in rows if row.meets_threshold] == list("abcde")
    assert [row.user_id for row in rows if row.in_top_k] == list("ab")
    no_threshold_rows = select_campaign_targets(scored_df, 0.9, 0).collect()
    assert {row[4:8] for row in no_threshold_rows} == {(None, None, None, False)}
