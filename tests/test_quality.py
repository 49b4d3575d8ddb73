import json

import pytest

from tests.support import START, collect_by_key, day, minute
from watchmill.jobs import marts
from watchmill.jobs.health import check_health
from watchmill.operators.health_checks import Limits
from watchmill.sources.catalog import MARTS, WAREHOUSE
from watchmill.sources.schemas import RUN_LOG_SCHEMA


def test_all_violation_types_are_counted_and_stored_and_fail_quality_gate(store, frame):
    marts.enforce_gate(store)
    invalid_marts = {
        "mart_retention": [
            (day(0), 1),
            (day(0), 1),
            (day(0), None),
            (None, 1),
            (None, 1),
        ],
        "mart_completion_rate": [
            (day(0), "a", -0.1),
            (day(0), "b", 1.0),
            (day(0), "c", None),
        ],
        "mart_ad_performance": [
            (day(0), "c1", 1, 1, 1, 1.5, 2.0),
            (day(0), "c2", 1, 0, 0, 0.0),
        ],
    }
    for name, rows in invalid_marts.items():
        store.replace(name, frame(MARTS[name].columns, rows))

    checks = collect_by_key(marts.check_marts(store), "test_type", "target")
    assert len(checks) == 13 and not any(check.gate_open for check in checks.values())
    assert {
        key: check.violations for key, check in checks.items() if not check.passed
    } == {
        ("not_null", "mart_retention.full_date"): 2,
        ("not_null", "mart_retention.active_users"): 1,
        ("not_null", "mart_completion_rate.avg_completion_rate"): 1,
        ("unique", "mart_retention.full_date"): 1,
        ("in_range", "rates"): 3,
    }
    violation = (
        store.read("mart_violations")
        .filter("mart_name = 'mart_ad_performance'")
        .first()
    )
    assert json.loads(violation.violating_row)["campaign_id"] == "c1"
    with pytest.raises(marts.QualityGateError, match="in_range rates: 3"):
        marts.enforce_gate(store)


def test_empty_store_fails_volume_check_and_warns_on_missing_metrics(store):
    checks = collect_by_key(check_health(store, None, START), "check_name")
    assert len(checks) == 11
    assert {
        name: (c.measured, c.status) for name, c in checks.items() if c.status != "pass"
    } == {
        "view_volume": (0, "fail"),
        "freshness_hours": (None, "warn"),
        "run_failures": (None, "warn"),
    }


def test_each_health_check_detects_its_failure_condition(store, frame):
    tables = {
        "dim_user": [(1, "u1"), (2, "u1")],
        "fact_view": [
            ("v1", 1, 1, 1, 1, 0, START, "play", 21601),
            ("v1", 9, 1, 1, 1, 0, START, "play", None),
            ("v2", 1, 1, 1, 1, 0, START, "play", 21600),
        ],
        "fact_ad": [("a1", 1, 1, 9, 1, 0, START, None, 1)],
    }
    for name, rows in tables.items():
        store.replace(name, frame(WAREHOUSE[name].columns, rows))
    attempts = [("failed", minute(1)), ("failed", minute(2)), ("retry", minute(2))]
    run_log_df = frame(
        RUN_LOG_SCHEMA,
        [(0, "", "", "", status, "", timestamp) for status, timestamp in attempts],
    )

    report_df = check_health(
        store, run_log_df, minute(24 * 60 + 1), Limits(min_views=3)
    )
    outcomes = {
        check.check_name: (check.measured, check.status)
        for check in report_df.collect()
    }
    failing_checks = [
        "duplicate_events",
        "duplicate_users",
        "orphan_views",
        "orphan_ads",
    ]
    failing_checks += ["watch_range", "click_rule", "run_failures"]
    assert outcomes == dict.fromkeys(failing_checks, (1, "fail")) | {
        "view_volume": (3, "pass"),
        "watch_null_pct": (33.33, "warn"),
        "freshness_hours": (24.0, "warn"),
        "dead_letters": (0, "pass"),
    }
    assert (
        collect_by_key(store.read("table_sizes"), "table_name")["fact_view"].row_count
        == 3
    )
