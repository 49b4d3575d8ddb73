"""Test reports against hand-computed results, covering ties, nulls and window boundaries."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.support import collect_by_key, column, day, minute
from watchmill.models import forecasting
from watchmill.operators.marts import lifetime_engagement
from watchmill.reports import audience, content, subscribers
from watchmill.streaming import monitors

VIEWS = """user_id STRING, event_timestamp TIMESTAMP_NTZ, event_id STRING, event_type STRING,
    content_id STRING"""
ADS = """user_id STRING, event_timestamp TIMESTAMP_NTZ, ad_event_id STRING, impression INT,
    click INT, content_id STRING"""


@pytest.mark.parametrize(
    ("now", "from_now"),
    [
        (160, (1, 1, minute(100), 60, True)),
        (160.5, (0, 0, minute(100), 60.5, False)),
        (99, (3, 4, minute(100), -1, True)),
    ],
)
def test_live_audience_includes_window_boundary_and_future_events(frame, now, from_now):
    events = [("a", 39.5), ("b", 40), ("c", 70), ("c", 100)]
    views = frame(VIEWS, [(user, minute(offset)) for user, offset in events])
    assert audience.get_live_audience(views, minute(now)).collect() == [
        (60, *from_now, 2, 3)
    ]


def test_live_audience_is_zero_without_views(frame):
    rows = audience.get_live_audience(frame(VIEWS, []), minute(0)).collect()
    assert rows == [(60, 0, 0, None, None, False, 0, 0)]


def test_live_feed_breaks_ties_by_kind_and_key_and_labels_ad_outcomes(frame):
    views = [
        ("u", minute(offset), key, "play")
        for offset, key in [(5, "b"), (5, "B"), (0, "a")]
    ]
    ads = [
        ("u", minute(5), "z", 0, 1),
        ("u", minute(9), "y", 1, None),
        ("u", minute(1), "x"),
    ]
    feed = audience.live_feed(frame(VIEWS, views), frame(ADS, ads), limit=5)
    assert sorted(
        feed.select("feed_position", "kind", "event_key", "detail").collect()
    ) == [
        (1, "ad", "y", "impression"),
        (2, "ad", "z", "click"),
        (3, "view", "B", "play"),
        (4, "view", "b", "play"),
        (5, "ad", "x", "no_fill"),
    ]


@pytest.fixture(scope="module")
def titles(frame):
    schema = """content_id STRING, genre STRING, total_watch_seconds BIGINT, language STRING,
        total_views BIGINT, unique_viewers BIGINT, completions BIGINT"""
    rows = [
        ("a", "Drama", None),
        ("c", "Drama", 7),
        ("b", "Drama", 7),
        ("d", "drama", 9),
    ]
    return frame(schema, [*rows, ("e", "drama", None), ("f", "News", 0)])


def test_top_titles_break_ties_by_id_and_sort_null_watch_time_last(titles):
    top_titles = collect_by_key(
        content.get_top_titles(titles, limit=2), "list_scope", "content_id"
    )
    genre_positions = {"b": 1, "c": 2, "d": 1, "e": 2, "f": 1}
    assert {key: row.list_position for key, row in top_titles.items()} == {
        ("all", "d"): 1,
        ("all", "b"): 2,
        **{("genre", title): position for title, position in genre_positions.items()},
    }


def test_tied_titles_share_a_rank(titles):
    ranked = content.rank_titles(titles)
    assert column(ranked, "rank_by_watch_time", "content_id") == [4, 2, 2, 1, 4, 4]
    assert set(column(ranked, "total_titles")) == {6}


def test_title_counts_as_new_before_release_and_for_thirty_days_after(frame):
    schema = "content_id STRING, genre STRING, language STRING, release_date DATE, full_date DATE"
    views = [("a", "Drama", "en", day(-30), day(offset)) for offset in (0, 0, 1, 29)]
    views += [("b", "Drama", "fr", day(9), day(0)), ("c", "drama", "en", None, day(28))]
    shares = content.exposure_share(frame(schema, views))
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    assert {row[:3]: row[3:] for row in shares.collect()} == {
        (march, "genre", "Drama"): (4, 2, 0.8, 0.75),
        (march, "genre", "drama"): (1, 1, 0.2, 1),
        (march, "language", "en"): (4, 2, 0.8, 0.75),
        (march, "language", "fr"): (1, 1, 0.2, 1),
        (march, "release", "new"): (3, 2, 0.6, 2 / 3),
        (march, "release", "catalogue"): (1, 1, 0.2, 1),
        (march, "release", "unknown"): (1, 1, 0.2, 1),
        (april, "genre", "Drama"): (1, 1, 1, 1),
        (april, "language", "en"): (1, 1, 1, 1),
        (april, "release", "catalogue"): (1, 1, 1, 1),
    }


def test_profiles_use_latest_subscription_and_zero_fill_inactive_users(frame):
    users = frame(
        "user_id STRING, subscription_type STRING, region STRING, device STRING",
        [("a",), ("b",), ("idle",)],
    )
    subscriptions = frame(
        "user_id STRING, subscription_id STRING, plan STRING, status STRING, start_date DATE",
        [("a", "s1", "Basic", "paused", day(1)), ("a", "s2", "Gold", "active", day(1))]
        + [
            ("a", "s9", "Family", "expired", None),
            ("b", "s3", "Basic", "active", None),
        ],
    )
    daily_df = frame(
        """user_id STRING, full_date DATE, total_watch_seconds DECIMAL(20,2), session_count BIGINT,
        completion_rate DOUBLE""",
        [("a", day(0), Decimal(10), 9, 1.0), ("a", day(1), Decimal(5), 1, 0.5)]
        + [("a", day(2), Decimal(0), 1, None), ("b", day(7), Decimal(1), 1, None)],
    )
    tickets = frame(
        "user_id STRING, created_at TIMESTAMP_NTZ", [("a", minute(3)), ("a", minute(8))]
    )
    profiles = subscribers.build_profiles(
        users, subscriptions, lifetime_engagement(daily_df), tickets
    )
    assert {
        user: row[4:] for user, row in collect_by_key(profiles, "user_id").items()
    } == {
        "a": ("s2", "Gold", "active", day(1), 15, 11, 0.75, day(2), 5, 2, minute(8)),
        "b": ("s3", "Basic", "active", None, 1, 1, None, day(7), 0, 0, None),
        "idle": (None, None, None, None, 0, 0, None, None, None, 0, None),
    }


def test_backtest_avoids_lookahead_and_skips_missing_days(frame):
    series = {
        offset: 100 + 3 * offset + offset**2 % 7 for offset in range(16) if offset != 5
    }
    series |= {17: 9000, 22: 1}
    history = [(day(offset), Decimal(seconds)) for offset, seconds in series.items()]
    result_df = forecasting.backtest(
        frame("full_date DATE, watch_seconds DECIMAL(20,2)", history)
    )
    rows = collect_by_key(result_df, "origin_date", "horizon")
    pairs = [(14, 15), (14, 17), (15, 17), (15, 22), (17, 22)]
    assert set(rows) == {(day(origin), target - origin) for origin, target in pairs}
    for origin, target in pairs:
        x, y = np.array([point for point in series.items() if point[0] <= origin]).T
        model = np.polynomial.Polynomial.fit(x, y, 1)
        predicted = model(target)
        margin = np.std(y - model(x))
        actual = series[target]
        row = rows[day(origin), target - origin]
        assert row[2:4] == (day(target), actual)
        expected = (
            predicted,
            predicted - margin,
            predicted + margin,
            abs(actual - predicted),
        )
        assert row[4:] == pytest.approx(expected)


def test_volume_baseline_requires_full_week_of_history(store, frame):
    counts = [(0, 1, 14), (1, 0, 70), (7, 0, 5), (7, 1, 6), (7, 2, 3), (8, 1, 12)]
    hourly_rows = [
        ("views", 0, minute(1440 * d + 60 * hour), None, n, 0) for d, hour, n in counts
    ]
    table = store.table("hourly_volume")
    table.replace(frame(table.spec.columns, hourly_rows))
    volume = monitors.read_volume(store).orderBy("hour_start").collect()
    assert [row[-2:] for row in volume] == [
        *[(None, None)] * 3,
        (2, 3),
        (0, None),
        (6 / 7, 14),
    ]
