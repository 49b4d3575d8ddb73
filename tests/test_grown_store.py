"""Tests that small batches and live reports avoid scanning historical data."""

import re
from datetime import datetime, timedelta
from hashlib import md5
from itertools import count
from pathlib import Path

import pytest

from tests.support import column, day, message, minute
from watchmill.jobs import warehouse
from watchmill.jobs.marts import build_marts, refresh_watch_time
from watchmill.operators.sessions import aggregate_visits
from watchmill.operators.star import EVENT_FACTS
from watchmill.plans.stored import Reports
from watchmill.sources.schemas import MESSAGE_SCHEMA
from watchmill.sources.store import Table
from watchmill.streaming import live_tables, loader, monitors
from watchmill.streaming.loader import MicroBatchLoader

IN_MAY = 70
LANDING_FILES = {
    "users": [("u1", "Free", "North", "TV")],
    "content": [("t1", "Drama", "", "", "50")],
    "views": [
        (f"f{n}", "u1", "t1", "play", "5", f"{day(n)} 00:00:00") for n in (0, IN_MAY)
    ],
    "ads": [
        (f"f{n}", "u1", "t1", "c1", "1", "0", f"{day(n)} 00:00:00") for n in (0, IN_MAY)
    ],
}


@pytest.fixture
def loaded(landing_of, store):
    warehouse.load_landed(landing_of(**LANDING_FILES), store, EVENT_FACTS)
    return store


def corrupt_month_files(store, table_glob: str, month_key: int) -> None:
    """Corrupt a month partition of the matching tables so that any read fails its checksum."""
    files = list(
        Path(store.root).glob(f"{table_glob}/*/month_key={month_key}/**/part-*")
    )
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def overwrite_views(store, row_count: int, timestamp_expr: str) -> Table:
    """Overwrite ``fact_view`` from eight tasks, using hashed IDs to defeat min/max skipping."""
    table = store.table("fact_view")
    copies_df = (
        table.read()
        .limit(1)
        .selectExpr("*", f"explode(sequence(0, {row_count - 1})) AS n")
    )
    overrides = ("md5(string(n)) AS event_id", f"{timestamp_expr} AS event_timestamp")
    views_df = copies_df.selectExpr("* EXCEPT (event_id, event_timestamp)", *overrides)
    table.replace(views_df.repartition(8))
    return table


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_batch_skips_old_dead_letters_and_progress_and_avoids_empty_writes(
    loaded, frame
):
    def load_batch(*messages: tuple) -> None:
        MicroBatchLoader(loaded, followers=monitors.FOLLOWERS).load(
            frame(MESSAGE_SCHEMA, list(messages))
        )

    load_batch(message(1, user_id="nobody"))
    load_batch(message(2, at=minute(1440 * IN_MAY), user_id="nobody"))
    corrupt_month_files(loaded, "stream/*", 202503)
    paths_before = sorted(Path(loaded.root).glob("warehouse/**/*"))
    load_batch(message(3, at=minute(1440 * IN_MAY), user_id="nobody"))

    assert sorted(Path(loaded.root).glob("warehouse/**/*")) == paths_before
    assert column(loaded.read("dead_letters", day(IN_MAY)), "msg_no") == [2, 3]
    assert column(loaded.table("progress").last_write(), "dead_lettered") == [3]


def test_small_batch_filters_users_before_any_shuffle(spark, loaded, frame, settings):
    users_table = loaded.table("dim_user")
    blank_columns = (
        f"'' AS {name}"
        for name in ("subscription_type", "region", "device", "source_file")
    )
    ids_df = spark.range(2, 50_000)
    users_table.append(
        ids_df.selectExpr("id AS user_key", "'u' || id AS user_id", *blank_columns)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    plans = []

    def capture_plan(batch) -> None:
        plans.append(batch.messages._jdf.queryExecution().executedPlan().toString())

    MicroBatchLoader(loaded, [capture_plan]).load(
        frame(MESSAGE_SCHEMA, [message(1), message(2)])
    )
    plan_above_scan = re.split(r"FileScan parquet \[user_key", plans[0])[0]
    nearest_node = re.findall(r"Exchange.*|\w+Join .*", plan_above_scan)[-1]
    assert (
        nearest_node.startswith("BroadcastHashJoin") and "LeftSemi" in nearest_node
    ), plans[0]


def test_lookup_skips_files_without_matching_ids(loaded):
    table = overwrite_views(
        loaded, 30_000, "make_timestamp_ntz(2025, n % 3 + 1, 1, 0, 0, 0)"
    )
    ids = [md5(str(n).encode()).hexdigest() for n in range(29_999, 30_200)]
    assert column(table.look_up(ids), "event_id") == ids[:1]
    assert rows_scanned(table.look_up(ids)) <= 10_000


def test_single_day_read_skips_rest_of_month(loaded):
    table = overwrite_views(
        loaded, 300_000, "make_timestamp_ntz(2025, 6, n % 10 + 1, 0, 0, n % 60)"
    )
    day_df = table.read(days=[20250605])
    assert day_df.count() == 30_000
    # Parquet skips whole pages of 20,000 rows, so a partial page may be read on either side.
    assert rows_scanned(day_df.select("date_key")) <= 70_000
    assert day_df.selectExpr("input_file_name()").distinct().count() == 1


@pytest.mark.parametrize("lookup_bytes", [0, loader.LOOKUP_BYTES])
def test_special_character_ids_are_deduplicated_across_months(
    loaded, frame, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(loader, "LOOKUP_BYTES", lookup_bytes)
    ids = ["it's", "back\\slash", "${spark.master}", "ñ😀", "a\0b", " f0", "f0"]
    for first_msg_no, timestamp in ((0, minute(0)), (100, minute(1440 * IN_MAY))):
        messages = [
            message(n, at=timestamp, event_id=event_id)
            for n, event_id in enumerate(ids, first_msg_no)
        ]
        MicroBatchLoader(loaded).load(frame(MESSAGE_SCHEMA, messages))
    assert sorted(column(loaded.read("fact_view"), "event_id")) == sorted(
        [*ids, f"f{IN_MAY}"]
    )


def test_late_view_merges_visits_without_scanning_intervening_months(loaded, frame):
    def load_batch(*timestamps: datetime) -> None:
        messages = [
            message(next(msg_numbers), at=timestamp) for timestamp in timestamps
        ]
        MicroBatchLoader(loaded, followers=[corrupt_and_update_visits]).load(
            frame(MESSAGE_SCHEMA, messages)
        )

    def corrupt_and_update_visits(batch) -> None:
        if loaded.table("visit_titles").exists:
            corrupt_month_files(loaded, "*/*", 202504)
        live_tables.update_visits(batch)

    msg_numbers = count()
    midnight = datetime(2025, 3, 5)
    step = timedelta(minutes=20)
    april = datetime(2025, 4, 10)
    may = datetime(2025, 5, 20)
    load_batch(
        midnight - 2 * step, midnight - step, midnight + step, april, may - step, may
    )
    load_batch(midnight, may + step)

    visit_titles_df = loaded.table("visit_titles").read(
        days=[20250304, 20250305, 20250519, 20250520]
    )
    assert sorted(row[1:5] for row in aggregate_visits(visit_titles_df).collect()) == [
        (midnight - 2 * step, midnight + step, 4, 1),
        (may - step, may + step, 3, 1),
    ]


def test_live_reports_and_lookback_refresh_prune_old_fact_partitions(loaded):
    build_marts(loaded, ["mart_watch_time"])
    corrupt_month_files(loaded, "warehouse/fact_*", 202503)
    reports = Reports(loaded, now=minute(1440 * IN_MAY + 5))
    assert reports.audience_live().first().events_now == 1
    assert column(reports.live_feed(limit=1), "event_key") == [f"f{IN_MAY}"]
    refresh_watch_time(loaded, day(IN_MAY - 3))
    assert column(
        loaded.read("mart_watch_time"), "change_vs_prev_day", "full_date"
    ) == [None, 0]
