import json
from decimal import Decimal

import pytest

from tests.support import START, collect_by_key, message, minute
from watchmill.plans.stored import Reports
from watchmill.queries import streams
from watchmill.reports.business import campaign_summary

NOON = "2025-03-03 12:00:00"
LANDING_FILES = {
    "users": [("u1", "Free", "North", "TV"), ("u2", "Free", "North", "TV")],
    "content": [("t1", "Drama", "", "", "120")],
    "views": [('v"1', "u1", "t1", "play", "3600", NOON)],
    "ads": [(f"f{n}", "u1", "t1", "c1", "1", "0", NOON) for n in range(10)],
}


def test_dashboard_counts_streamed_views_immediately_and_preserves_stored_cpm(
    spark, landing_of
):
    messages = [
        message(1, user_id="u2", watch_seconds=7200),
        message(2, "ads"),
        message(3, "ads"),
    ]
    folder = landing_of(**LANDING_FILES, stream_messages=messages).folder
    phases = collect_by_key(streams.live_dashboard(spark, folder), "phase")
    assert {phase: (*row[1:5], *row[-2:]) for phase, row in phases.items()} == {
        "batch": (1, 1, 1, 0.5, Decimal("0.05"), 5),
        "streamed": (3, 2, 2, 0.5, Decimal("0.05"), 5),
        "rebuilt": (3, 2, 2, 0.75, Decimal("0.06"), 5),
    }


def test_campaign_summary_uses_stored_cpm_and_breaks_ties_by_id(frame):
    schema = """campaign_id STRING, ad_opportunities BIGINT, impressions BIGINT, clicks BIGINT,
        assumed_cpm_usd DECIMAL(10,2)"""
    rows = [
        ("b", 900, 600, 3),
        ("b", 1100, 400, None),
        ("a", 1000, 1000, 0),
        ("c", 5, None, None),
    ]
    mart = frame(schema, [(*row, Decimal(5)) for row in rows])
    campaigns = collect_by_key(campaign_summary(mart), "campaign_id")
    assert campaigns["b"][1:] == (2, 2000, 1000, 3, 0.5, 0.003, 5, 5)
    assert (campaigns["a"].list_position, campaigns["c"].list_position) == (1, 3)


@pytest.mark.parametrize(
    "report, option, value",
    [
        ("churn_risk", "tier", "High"),
        ("alerts", "status", "opened"),
        ("alerts", "alert_type", "content"),
        ("alerts", "severity", "severe"),
        ("alerts", "offset", -1),
        ("audience_live", "window_minutes", 0),
        ("live_feed", "limit", 0),
        ("top_content", "limit", -1),
        ("campaigns", "limit", 0),
    ],
)
def test_reports_reject_invalid_parameters(store, report, option, value):
    with pytest.raises(ValueError, match=option):
        getattr(Reports(store), report)(**{option: value})


def test_published_events_are_shuffled_numbered_and_timestamped(spark, landing_of):
    published = streams.publish_silver_events(
        spark, landing_of(**LANDING_FILES).folder, START, rate=4
    )
    rows = published.orderBy("send_no").collect()
    assert [row[2:4] for row in rows] == [(n + 1, minute(n / 240)) for n in range(11)]
    assert [row.msg_key for row in rows] != sorted(row.msg_key for row in rows)
    (view,) = (row for row in rows if row.topic == "views")
    payload = json.loads(view.payload)
    assert payload.pop("timestamp").startswith(view.sent_at.isoformat().rstrip("0"))
    expected = {
        "event_id": 'v"1',
        "user_id": "u1",
        "content_id": "t1",
        "event_type": "play",
    }
    assert payload == expected | {"watch_seconds": 3600}
