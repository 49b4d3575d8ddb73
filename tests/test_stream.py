import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import column, day, message, minute
from watchmill.jobs import warehouse
from watchmill.jobs.marts import build_marts
from watchmill.operators.star import EVENT_FACTS
from watchmill.sources.schemas import MESSAGE_SCHEMA
from watchmill.sources.store import Table
from watchmill.streaming import feeds, live_tables, loader, monitors
from watchmill.streaming.loader import MicroBatchLoader

NOON = "2025-03-03 12:00:00"
FOLLOWERS = (loader.record_outcomes, *live_tables.POST_WRITE_STEPS, *monitors.FOLLOWERS)
LANDING_FILES = {
    "users": [
        ("u1", "Free", "North", "TV"),
        ("u2", "Free", "North", "TV"),
        ("u3", "", "", "Web"),
    ],
    "content": [("t1", "Drama", "", "", "50"), ("t2", " ", "", "", "20")],
    "views": [("v3", "u1", "t1", "play", "5", NOON)],
    "ads": [
        ("a3", "u1", "t1", "c1", "1", "0", NOON),
        ("a4", "u1", "t1", "c2", "?", "?", NOON),
    ],
}


def shuffled_messages(count: int) -> list[tuple]:
    """Generate out-of-order messages, including duplicates, late arrivals and invalid records."""
    rng, rows = random.Random(8), []
    for index in range(count):
        event_time = minute(
            rng.choice([0, 1440, 1440 * 9]) + 15 * rng.randrange(-20, 20)
        )
        event_no = rng.randrange(count)
        row = message(
            index * 7,
            rng.choice(["views", "views", "ads"]),
            event_time,
            event_id=f"v{event_no}",
            ad_event_id=f"a{event_no}",
            user_id=rng.choice(["u1", "u1", "u1", "u2", "u3", "nobody"]),
            content_id=rng.choice(["t1", "t2"]),
            campaign_id=rng.choice(["c1", "c2"]),
            watch_seconds=rng.choice([None, 12.345, 600]),
            impression=rng.choice([None, 0, 1]),
            click=rng.choice([None, 0, 1]),
        )
        rows.append((*row[:-1], minute(0) + timedelta(hours=1.5 * index)))
    return rows


def test_replay_delivers_all_messages_in_order(landing_of, tmp_path):
    msg_numbers = [-5, *range(0, 50, 3), 10**15]
    messages = landing_of(
        stream_messages=[message(msg_no) for msg_no in reversed(msg_numbers)]
    ).messages()
    batches = []
    writer = feeds.replay_messages(messages, batches=4).writeStream.trigger(
        availableNow=True
    )
    batch_collector = writer.foreachBatch(
        lambda batch, _: batches.append(column(batch, "msg_no"))
    )
    batch_collector.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(batches) == 4
    assert [msg_no for batch in batches for msg_no in batch] == msg_numbers


def test_dead_letter_replay_recovers_events_for_late_arriving_user(landing_of, store):
    messages = [message(1, user_id="u9"), message(2, user_id="u9", event_id="v1")]
    messages += [
        message(5, user_id="u9", timestamp=""),
        (6, "ads", None, None, minute(0)),
    ]
    users = [*LANDING_FILES["users"], (9, day(9), "u9")]
    landing = landing_of(**LANDING_FILES | {"users": users}, stream_messages=messages)
    warehouse.load_landed(landing.before(day(5)), store, EVENT_FACTS)
    MicroBatchLoader(store, followers=FOLLOWERS).load(landing.messages())
    warehouse.load_landed_dimensions(landing, store)

    outcomes = column(loader.replay_dead_letters(store), "outcome", "msg_no")
    assert outcomes == ["inserted", "duplicate", "dead_letter", "dead_letter"]
    assert loader.replay_dead_letters(store).count() == 2
    assert column(store.read("fact_view"), "event_id") == ["v1", "v3"]
    assert column(store.read("dead_letters"), "reason", "msg_no") == [
        "bad_timestamp",
        "malformed",
    ]


def test_out_of_order_duplicate_and_replayed_batches_count_exactly_once(
    landing_of, store, frame
):
    landing = landing_of(
        **LANDING_FILES
        | {"users": [*LANDING_FILES["users"], (9, day(9), "u9", "", "", "TV")]}
    )
    warehouse.load_landed(landing.before(day(5)), store, EVENT_FACTS)
    build_marts(store, ["mart_ad_performance"], Decimal(5))
    first_batch = [(*message(1, user_id="u9"), 0), (*message(10, at=minute(10)), 0)]
    late_batch = [(*message(2, at=minute(2)), 1), (*message(5, "ads"), 1)]
    for rows in (first_batch, late_batch, first_batch):
        MicroBatchLoader(store, followers=FOLLOWERS).load(
            frame(f"{MESSAGE_SCHEMA}, partition_no INT", rows)
        )
    warehouse.load_landed_dimensions(landing, store)
    loader.replay_dead_letters(store, live_tables.get_post_write_steps(store))

    assert [row[2:4] for row in live_tables.read_day_watch_time(store).collect()] == [
        (3, 180)
    ]
    assert [row[3:] for row in live_tables.read_audience(store).collect()] == [
        (3, 2)
    ] * 4
    assert column(live_tables.read_visits(store), "event_count", "user_id") == [2, 1]
    ads = store.read("mart_ad_performance").filter("campaign_id = 'c1'").first()
    assert (ads.ad_opportunities, ads.streamed_events, ads.assumed_cpm_usd) == (2, 1, 5)
    assert monitors.read_progress(store).collect() == [(4, 5, 3, 1)]
    assert column(monitors.read_volume(store), "message_count", "topic") == [1, 3]
    zero_lag_df = monitors.read_lag(store).filter("consumer_lag = 0")
    assert column(zero_lag_df, "committed_offset", "topic", "partition_no") == [1, 2, 1]


def test_empty_stream_writes_no_rows(landing_of, store, tmp_path):
    MicroBatchLoader(store, followers=FOLLOWERS).drain(
        feeds.replay_messages(landing_of().messages()), str(tmp_path)
    )
    assert monitors.read_progress(store).isEmpty()
    assert loader.replay_dead_letters(store).isEmpty()
