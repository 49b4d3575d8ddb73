from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import START, column, message
from watchmill.operators import messages
from watchmill.sources.schemas import MESSAGE_SCHEMA
from watchmill.streaming import feeds

NAN = float("nan")


@pytest.fixture(scope="module")
def judge(frame):
    ids = {"user_id": "u1", "content_id": "t1", "campaign_id": "c1"}
    reference_dfs = {
        name: frame(f"{name} STRING", [(value,), (None,)])
        for name, value in ids.items()
    }
    return lambda rows: messages.validate_messages(
        frame(MESSAGE_SCHEMA, rows).repartition(1), reference_dfs
    )


def test_payload_is_malformed_unless_single_json_object(judge):
    valid = message(0)[3]
    # Deliberately corrupted payloads.
    payloads = [
        None,
        "",
        "null",
        "17",
        '"text"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid[:30],
    ]
    payloads += [f"{valid} x", f"{valid},{valid}", f"{valid}]", valid.replace('"', "'")]
    payloads += [valid + ",{}]", valid + ",null] junk", f"{valid},{valid}]"]
    validated_df = judge(
        [(n, "views", None, payload, START) for n, payload in enumerate(payloads)]
    )
    assert column(validated_df, "reason", "msg_no") == ["malformed"] * len(payloads)


def test_rejection_reason_is_first_failed_check(judge):
    cases = [
        ("unknown_reference", "views", {"user_id": "U1", "timestamp": "soon"}),
        ("unknown_reference", "views", {"content_id": None, "CONTENT_ID": "t1"}),
        ("unknown_reference", "promos", {"campaign_id": "c2"}),
        (
            "bad_timestamp",
            "views",
            {"timestamp": "2025-02-30T00:00:00Z", "event_id": None},
        ),
        ("bad_timestamp", "ads", {"timestamp": "0001-01-01T00:00:00+05:00"}),
        ("missing_field", "views", {"event_type": NAN, "watch_seconds": "a while"}),
        ("missing_field", "ads", {"ad_event_id": None, "event_id": "v1"}),
        ("bad_number", "views", {"watch_seconds": "NaN"}),
        ("bad_number", "views", {"watch_seconds": 99999999.995}),
        ("bad_number", "views", {"watch_seconds": [1]}),
        ("bad_number", "ads", {"impression": True}),
        ("bad_number", "ads", {"click": 0.5}),
        (
            None,
            "views",
            {"campaign_id": "c2", "click": "yes", "debug": {"user_id": NAN}},
        ),
        (None, "ads", {"watch_seconds": "a while", "log": 'say "NaN" \\' * 20_000}),
    ]
    validated_df = judge(
        [message(n, topic, **fields) for n, (_, topic, fields) in enumerate(cases)]
    )
    assert column(validated_df, "reason", "msg_no") == [case[0] for case in cases]


def test_validation_preserves_payload_values(judge):
    message_rows = [
        message(1, event_type=" PLAY: NaN,", watch_seconds=-1.005),
        message(2, event_type="NaN", watch_seconds=NAN),
        message(3, watch_seconds="88.5"),
        message(4, "ads", impression=0.0, click="1"),
    ]
    validated_df = judge(message_rows).orderBy("msg_no")
    values_df = validated_df.select(
        "reason", "event_type", "watch_seconds", "impression", "click"
    )
    assert list(map(tuple, values_df.collect())) == [
        (None, " PLAY: NaN,", Decimal("-1.01"), None, None),
        (None, "NaN", None, None, None),
        (None, "play", Decimal("88.5"), None, None),
        (None, None, None, 0, 1),
    ]


def test_kafka_message_numbers_are_unique_and_preserve_partition_order(frame):
    schema = """topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY,
        timestamp TIMESTAMP"""
    positions = [
        ("tv.views", 0, 0),
        ("tv.views", 0, 1),
        ("tv.views", 1, 0),
        ("tv.ads", 0, 0),
    ]
    arrival_time = datetime(2025, 6, 1, 12, tzinfo=UTC)
    records_df = frame(
        schema,
        [(*position, b"k", "{é}".encode(), arrival_time) for position in positions],
    )
    rows = feeds.parse_kafka_records(records_df, "tv.views").collect()

    assert len({row.msg_no for row in rows}) == 4 and rows[0].msg_no < rows[1].msg_no
    assert rows[0][1:] == ("views", "k", "{é}", arrival_time.replace(tzinfo=None), 0)
    assert rows[3].topic == "ads"
