import random
from itertools import groupby

import pytest

from tests.support import minute
from watchmill.operators import sessions

SCHEMA = """user_id STRING, event_timestamp TIMESTAMP_NTZ, event_id STRING, content_id STRING,
    watch_seconds DECIMAL(10,2), event_type STRING"""


@pytest.fixture(scope="module")
def events():
    """Generate events skewed toward one user, with timestamp ties and gaps around 30 minutes."""
    rng, rows = random.Random(4), []
    for user, count, rate in (
        ("shared", 3000, 60),
        ("a", 1500, 1),
        ("b", 80, 1),
        ("c", 1, 1),
    ):
        elapsed_minutes, title = 0, "t0"
        for _ in range(count):
            elapsed_minutes += (
                rng.choice([0, 0, 1, 2, 5, 29, 30, 30 + 1 / 60, 200]) / rate
            )
            title = rng.choice([title, title, title, f"t{rng.randrange(3)}"])
            event_type = rng.choice(["play", "play", "complete"])
            event_id = f"v{rng.getrandbits(48):x}"
            rows.append(
                (
                    user,
                    minute(elapsed_minutes),
                    event_id,
                    title,
                    rng.choice([None, 7]),
                    event_type,
                )
            )
    return rows


def build_expected_sessions(events, at_title_change):
    """Sessionize each user's events in plain Python as a reference implementation."""
    for user, user_events in groupby(sorted(events), key=lambda event: event[0]):
        user_sessions = []
        for event in user_events:
            previous = user_sessions[-1][-1] if user_sessions else None
            is_idle = (
                previous is None or (event[1] - previous[1]).total_seconds() > 1800
            )
            if is_idle or (at_title_change and event[3] != previous[3]):
                user_sessions.append([])
            user_sessions[-1].append(event)
        yield from (
            (user, session_no, session)
            for session_no, session in enumerate(user_sessions, 1)
        )


def sum_watch_seconds(session):
    return sum(event[4] or 0 for event in session)


def test_sessionize_views_matches_reference_implementation(frame, events, many_tasks):
    expected = [
        (
            user,
            session_no,
            rows[0][3],
            rows[0][1],
            rows[-1][1],
            len(rows),
            sum_watch_seconds(rows),
        )
        + (any(event[5] == "complete" for event in rows),)
        for user, session_no, rows in build_expected_sessions(
            events, at_title_change=True
        )
    ]
    assert (
        sorted(map(tuple, sessions.sessionize_views(frame(SCHEMA, events)).collect()))
        == expected
    )


def test_incrementally_merged_visits_match_reference_implementation(frame, events):
    expected = [
        (
            user,
            rows[0][1],
            rows[-1][1],
            len(rows),
            len({event[3] for event in rows}),
            sum_watch_seconds(rows),
        )
        for user, _, rows in build_expected_sessions(events, at_title_change=False)
    ]
    first_batch, second_batch = (
        sessions.events_to_visits(frame(SCHEMA, events[n::2])) for n in (0, 1)
    )
    visits = sessions.join_visits(
        sessions.join_visits(first_batch).unionByName(second_batch)
    )
    assert sorted(map(tuple, sessions.aggregate_visits(visits).collect())) == expected
