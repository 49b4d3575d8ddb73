import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.support import collect_by_key, column, day
from watchmill.jobs.marts import refresh_watch_time
from watchmill.operators import marts, sketches

WATCH_TIME_SCHEMA = (
    "full_date DATE, genre STRING, device_name STRING, watch_seconds DECIMAL(10,2)"
)


def test_retention_is_zero_after_a_day_without_users(frame):
    activity = [
        ("a", day(0)),
        ("b", day(0)),
        ("a", day(1)),
        ("a", day(1)),
        ("a", day(3)),
    ]
    mart_df = marts.retention(frame("user_id STRING, full_date DATE", activity))
    assert column(mart_df, "day_over_day_retention_rate", "full_date") == [
        None,
        0.5,
        0.0,
    ]


@pytest.mark.parametrize(("as_complete", "rate"), [(True, 0.75), (False, 0.625)])
def test_completion_rate_is_capped_and_skips_titles_without_duration(
    frame, as_complete, rate
):
    schema = "user_id STRING, full_date DATE, watch_seconds DECIMAL(10,2), duration_min DOUBLE"
    views = [
        ("a", day(0), *view) for view in [(15, 1.0), (600, 1.0), (None, 1.0), (5, 0.0)]
    ]
    mart_df = marts.engagement_daily(
        frame(schema, views), unknown_watch_is_complete=as_complete
    )
    assert mart_df.first()[3:] == (620, 4, rate)


def test_ad_rates_are_null_for_null_flags_or_zero_impressions(frame):
    flags = {
        "unknown": [(None, None)],
        "unfilled": [(0, 0)],
        "filled": [(1, 1), (None, 0)],
    }
    ads = [
        (day(0), campaign, *pair) for campaign, pairs in flags.items() for pair in pairs
    ]
    schema = "full_date DATE, campaign_id STRING, impression INT, click INT"
    by_campaign = collect_by_key(
        marts.ad_performance(frame(schema, ads), cpm_usd=Decimal(5)), "campaign_id"
    )
    assert by_campaign["unknown"][3:8] == (None, None, None, None, None)
    assert by_campaign["unfilled"][3:8] == (0, 0, 0.0, None, 0)
    assert by_campaign["filled"][3:8] == (1, 1, 0.5, 1.0, Decimal("0.01"))


def test_lookback_refresh_replaces_recent_days_without_rewriting_older_ones(
    frame, store
):
    def make_views(seconds_by_day):
        return frame(
            WATCH_TIME_SCHEMA,
            [(day(n), "Drama", "TV", seconds) for n, seconds in seconds_by_day.items()],
        )

    initial_df = store.replace(
        "mart_watch_time", marts.watch_time(make_views({0: 10, 40: 20, 41: 30}))
    )
    for _ in range(2):
        refresh_watch_time(store, day(40), make_views({0: 99, 41: 35, 42: 50}))

    mart_df = store.read("mart_watch_time")
    assert column(mart_df, "total_watch_seconds", "full_date") == [10, 35, 50]
    assert column(mart_df, "change_vs_prev_day", "full_date") == [None, 25, 15]
    assert all(
        "202504" in path
        for path in set(mart_df.inputFiles()) - set(initial_df.inputFiles())
    )


@pytest.fixture(scope="module")
def crowd():
    """Views with enough distinct users to put the sketches in estimation mode."""
    rng, views = random.Random(3), []
    for _ in range(80_000):
        title = min(rng.randrange(12), 7)
        view_day = day(rng.choice([0, 1, 6, 7, 29, 30, 31]))
        views.append(
            (f"u{rng.randrange(40_000)}", f"t{title}", "g" * (title % 2), view_day)
        )
    return views


AUDIENCE_SCHEMA = "user_id STRING, content_id STRING, genre STRING, full_date DATE"


def test_estimated_active_users_are_close_to_exact_counts(frame, crowd):
    for row in sketches.active_users(frame(AUDIENCE_SCHEMA, crowd)).collect():
        for period, days in sketches.PERIOD_DAYS.items():
            users = {
                view[0] for view in crowd if 0 <= (row.full_date - view[3]).days < days
            }
            assert row[period] == pytest.approx(len(users), rel=0.03)


def test_estimated_viewers_are_close_to_exact_counts(frame, crowd):
    viewers = defaultdict(list)
    for user, title, genre, _ in crowd:
        for group_key in (("title", title), ("genre", genre), ("all", "all")):
            viewers[group_key].append(user)
    estimates = collect_by_key(
        sketches.estimate_content_viewers(frame(AUDIENCE_SCHEMA, crowd)),
        "grain",
        "member",
    )

    assert estimates.keys() == viewers.keys()
    for group_key, users in viewers.items():
        assert estimates[group_key].view_count == len(users)
        assert estimates[group_key].unique_viewers == pytest.approx(
            len(set(users)), rel=0.03
        )
    assert sketches.estimate_content_viewers(frame(AUDIENCE_SCHEMA, [])).isEmpty()
