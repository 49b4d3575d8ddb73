"""Tests for the shuffle, broadcast and write behavior of jobs on large tables."""

import gzip
import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    column,
    day,
    query_expected_rows,
    message,
    minute,
    collect_rows,
)
from watchmill.jobs import models, warehouse
from watchmill.jobs.marts import build_marts
from watchmill.jobs.silver import clean_sources
from watchmill.models import seasonality
from watchmill.operators import cleaning, messages, screening, sessions, star
from watchmill.operators.star import EVENT_FACTS, FACT_AD, FACT_SUBSCRIPTION, FACT_VIEW
from watchmill.plans.stored import read_fact
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import ADS, MESSAGE_SCHEMA
from watchmill.sources.store import Table
from watchmill.streaming import feeds, live_tables, loader, publisher
from watchmill.toolkit import sieve
from watchmill.toolkit.sieve import BloomFilter

EVENT_COUNT = 2000
NOON = "2025-03-03 12:00:00"
IN_JUNE = 100


@pytest.fixture(scope="module")
def landing(landing_of):
    """Valid events plus duplicates, orphans, null IDs and bad timestamps. User u9 lands in June."""
    events = [
        (f"e{n}", f"u{n % 9}", f"t{n % 4}", str(minute(n))) for n in range(EVENT_COUNT)
    ]
    events += [
        ("e1", "u2", "t2", NOON),
        ("e2", "nobody", "t1", NOON),
        ("late", "u9", "t1", NOON),
    ]
    events += [("stray", "nobody", "t1", NOON), ("stray", "u1", "t1", NOON)]
    events += [("untimed", "u1", "t1", "soon"), ("untimed", "u1", "t1", NOON)]
    events += [
        ("x1", None, "t1", NOON),
        ("x2", "u1", "nothing", NOON),
        ("x3", "u1", "t1", ""),
    ]
    events += [(None, "u1", "t1", NOON), ("NA", "u1", "t1", NOON)]
    users = [(f"u{n}", "Free", "North", "TV") for n in range(9)]
    message_rows = [
        message(1),
        message(2, event_id="e7"),
        message(3, user_id="u9"),
        message(4, "ads"),
    ]
    return landing_of(
        users=[*users, (10, day(IN_JUNE), "u9", "Free", "North", "TV")],
        content=[(f"t{n}", "Drama", "English", "", "50") for n in range(4)],
        views=[(*ids, "play", "5", timestamp) for *ids, timestamp in events],
        ads=[
            (*e[:3], f"c{max(n - EVENT_COUNT + 2, 1)}", "1", "0", e[3])
            for n, e in enumerate(events)
        ],
        subscriptions=[("s1", "u1", "Basic", "active", "2025-01-01")],
        support=[("k1", "u1", "Billing", NOON)],
        stream_messages=message_rows,
    )


@pytest.fixture
def sieved(monkeypatch):
    """Enable Bloom filtering for the views and ads in ``landing`` and skip input repartitioning."""
    monkeypatch.setattr(sieve, "MIN_ROWS", EVENT_COUNT // 2)
    monkeypatch.setattr(Landing, "_spread", lambda _, df: df)


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the executed plan of the last DataFrame written to each table."""
    plans, original_write = {}, Table._write

    def spy_write(table, df):
        plans[table._folder.path.rpartition("/")[2]] = executed_plan(df)
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", spy_write)
    return plans


def executed_plan(df) -> str:
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_large_shuffles(plan: str) -> int:
    """Count the shuffle stages that moved more than ``EVENT_COUNT / 2`` rows."""
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^,)]+)", plan
    )
    return sum(float(row_count) > EVENT_COUNT / 2 for row_count in row_counts)


def broadcast_columns(plan: str) -> str:
    return " ".join(re.findall(r"\) BroadcastQueryStage\nOutput.*", plan))


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(5000).selectExpr("id AS n", "nullif(id, 0) AS key")
    bloom_filter = BloomFilter.of(df.filter("n % 10 = 0").selectExpr("int(key)"))
    matched, unmatched = (
        column(split_df, "n") for split_df in bloom_filter.split(df, "key")
    )
    assert sorted(matched + unmatched) == list(range(5000))
    assert set(matched) >= set(range(0, 5000, 10))
    assert column(bloom_filter.keep(df, "key"), "n") == matched
    assert bloom_filter.words.count() <= max_words
    assert max_words == 1 or len(matched) < 550


def test_cleaning_and_loading_do_not_broadcast_users(landing, store, sieved, written):
    report_df = clean_sources(landing, store).drop("reported_at")
    warehouse.load(store)
    assert [
        name for name, plan in written.items() if "user_id" in broadcast_columns(plan)
    ] == []
    assert "content_id" in broadcast_columns(written["fact_view"])
    assert (
        count_large_shuffles(written["views"])
        == count_large_shuffles(written["ads"])
        == 0
    )
    assert_same_rows(
        collect_rows(report_df), query_expected_rows(landing.folder, "bronze_to_silver")
    )
    for name in ("views", "ads"):
        cleaned_df = store.read(name).drop("source_file", "ingested_at")
        assert_same_rows(
            collect_rows(cleaned_df),
            query_expected_rows(landing.folder, f"clean_{name}"),
        )


def test_incremental_load_shuffles_only_potentially_new_rows(
    landing, store, sieved, written
):
    for snapshot in (landing.before(day(IN_JUNE)), landing):
        clean_sources(snapshot, store)
        inserted = warehouse.load(store, [FACT_VIEW])
    assert column(inserted["fact_view"], "event_id") == ["late"]
    assert "event_id" not in broadcast_columns(written["fact_view"])
    assert count_large_shuffles(written["fact_view"]) == 0

    assert warehouse.load(store, [FACT_VIEW])["fact_view"].count() == 0
    assert "Exchange" not in written["fact_view"]
    assert store.read("fact_view").count() == EVENT_COUNT + 1


def test_large_batch_does_not_shuffle_stored_ids(
    landing, store, written, settings, monkeypatch
):
    warehouse.load_landed(landing, store, [FACT_VIEW])
    monkeypatch.setattr(loader, "LOOKUP_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for _ in range(2):
        loader.MicroBatchLoader(store, [loader.insert_views], facts=[FACT_VIEW]).load(
            landing.messages()
        )
        assert count_large_shuffles(written["fact_view"]) == 0
        streamed_df = store.read("fact_view").filter("msg_no IS NOT NULL")
        assert column(streamed_df, "event_id") == ["v1", "v3"]
    assert all(".zstd." in name for name in store.read("fact_view").inputFiles())


def test_publisher_writes_each_event_once_in_seeded_hash_order(
    spark, landing, store, tmp_path, monkeypatch
):
    clean_sources(landing, store)
    inbox = str(tmp_path / "inbox")
    written_paths = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        written_paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    published_count = publisher.publish_events(store, inbox, minute(0), seed=7)
    assert (published_count, written_paths) == (2 * EVENT_COUNT + 2, [inbox])
    hashed_df = spark.read.parquet(inbox).selectExpr(
        "msg_no", "xxhash64(7, topic, msg_key) AS draw"
    )
    assert column(hashed_df, "msg_no", "draw") == list(range(1, published_count + 1))


def test_direct_load_sorts_only_potential_duplicates(landing, store, sieved):
    valid_df = screening.usable_rows(ADS, landing.lines(ADS), EVENT_COUNT)
    assert count_large_shuffles(executed_plan(valid_df)) == 0
    assert (
        count_large_shuffles(
            executed_plan(cleaning.clean_without_orphan_check(ADS, landing.lines(ADS)))
        )
        == 1
    )

    inserted = warehouse.load_landed(landing, store, EVENT_FACTS)
    assert column(inserted["dim_campaign"], "campaign_id") == ["c1", "c4"]
    for fact in EVENT_FACTS:
        expected_rows = query_expected_rows(landing.folder, f"clean_{fact.source.name}")
        stored_df = read_fact(store, fact, *fact.dimensions).select(*expected_rows[0])
        assert_same_rows(collect_rows(stored_df), expected_rows)


def test_unique_viewer_count_shuffles_only_key_pairs(landing, store, written):
    mart_name = "mart_content_performance"
    warehouse.load_landed(landing, store, [FACT_VIEW])
    build_marts(store, [mart_name])
    column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: .*[\[ ]user_key#", written[mart_name]
    )
    assert set(column_counts) == {"2"}
    assert broadcast_columns(written[mart_name]) == ""
    assert_same_rows(
        collect_rows(store.read(mart_name)),
        query_expected_rows(landing.folder, mart_name),
    )


def test_visit_rebuild_persists_events_and_replaced_visits(
    landing, store, frame, monkeypatch
):
    persisted_flags = []
    original_join_visits = sessions.join_visits
    original_upsert = Table.upsert

    def spy_join_visits(events_df):
        persisted_flags.append(events_df.storageLevel.useDisk)
        return original_join_visits(events_df)

    def spy_upsert(table, df, replacing):
        persisted_flags.append(replacing.storageLevel.useDisk)
        original_upsert(table, df, replacing)

    warehouse.load_landed(landing, store, [FACT_VIEW])
    monkeypatch.setattr(sessions, "join_visits", spy_join_visits)
    monkeypatch.setattr(Table, "upsert", spy_upsert)
    batch_loader = loader.MicroBatchLoader(
        store, [loader.insert_views], [live_tables.update_visits], [FACT_VIEW]
    )
    for minutes in ([0, 50], [25]):
        batch_loader.load(
            frame(MESSAGE_SCHEMA, [message(n, at=minute(n)) for n in minutes])
        )
    assert persisted_flags == [True] * 4
    visits = live_tables.read_visits(store).collect()
    assert [tuple(visit) for visit in visits] == [
        ("u1", minute(0), minute(50), 3, 1, 180)
    ]


def test_refresh_before_replay_does_not_shuffle_stored_events(
    landing, store, sieved, written
):
    warehouse.load_landed(landing.before(day(IN_JUNE)), store, EVENT_FACTS)
    loader.MicroBatchLoader(store).load(landing.messages())
    inserted = warehouse.load_landed(landing, store, EVENT_FACTS)
    for fact in EVENT_FACTS:
        assert column(inserted[fact.name], fact.business_key) == ["late"]
        assert count_large_shuffles(written[fact.name]) == 0
    outcomes_df = loader.replay_dead_letters(store).drop("replayed_at")
    assert column(outcomes_df, "outcome") == ["inserted"]
    assert_same_rows(
        collect_rows(outcomes_df),
        query_expected_rows(landing.folder, "dead_letter_replay"),
    )


@pytest.fixture(scope="module")
def two_deliveries(landing_of):
    """Initial and June ad batches of similar size, with duplicates, orphans and rare campaigns."""

    def make_ad(event_id, user_id="u1", campaign_id="c1", timestamp=NOON) -> tuple:
        return event_id, user_id, "t1", campaign_id, "1", "0", timestamp

    old_ads = [make_ad(f"old{n}") for n in range(EVENT_COUNT)]
    old_ads += [
        make_ad("late", "u9", "of_late"),
        make_ad("stray", "nobody", "never"),
        make_ad("untimed", timestamp=""),
    ]
    new_ads = [make_ad(f"new{n}", campaign_id="c2") for n in range(EVENT_COUNT)]
    new_ads += [
        make_ad(event_id, campaign_id="never")
        for event_id in ("old1", "new1", "stray", "untimed", None)
    ]
    new_ads += [
        make_ad("streamed", campaign_id="of_streamed"),
        make_ad("single", campaign_id="rare"),
    ]
    dated_ads = [(day(0), *row) for row in old_ads] + [
        (day(IN_JUNE), *row) for row in new_ads
    ]
    return landing_of(
        users=[
            ("u1", "Free", "North", "TV"),
            (10, day(IN_JUNE), "u9", "Free", "North", "TV"),
        ],
        content=[("t1", "Drama", "English", "", "50")],
        ads=[(n, *row) for n, row in enumerate(dated_ads)],
        stream_messages=[message(1, "ads", ad_event_id="streamed")],
    )


@pytest.mark.parametrize("keys_per_probe", [64, 2**62])
def test_refresh_shuffles_new_events_only_for_user_join(
    two_deliveries, store, sieved, written, monkeypatch, keys_per_probe
):
    monkeypatch.setattr(screening, "KEYS_PER_PROBE", keys_per_probe)
    warehouse.load_landed(two_deliveries.before(day(IN_JUNE)), store, [FACT_AD])
    loader.MicroBatchLoader(store, [loader.insert_ads], facts=[FACT_AD]).load(
        two_deliveries.messages()
    )
    inserted = warehouse.load_landed(two_deliveries, store, [FACT_AD])

    new_ids = ["late", "single", *(f"new{n}" for n in range(EVENT_COUNT))]
    assert column(inserted["fact_ad"], "ad_event_id") == sorted(new_ids)
    assert column(inserted["dim_campaign"], "campaign_id") == [
        "c2",
        "of_late",
        "of_streamed",
        "rare",
    ]
    # If the probe samples no keys, new IDs also enter the Bloom filter and their rows are compared.
    assert count_large_shuffles(written["fact_ad"]) == (
        1 if keys_per_probe < EVENT_COUNT else 3
    )


def test_campaign_dimension_loads_without_shuffling_ads(
    landing, store, sieved, written
):
    inserted = warehouse.load_landed(landing, store, [FACT_AD])
    assert column(inserted["dim_campaign"], "campaign_id") == ["c1", "c4"]
    assert store.read("dim_campaign").select("campaign_key").distinct().count() == 2
    assert count_large_shuffles(written["dim_campaign"]) == 0


def test_large_user_source_is_cleaned_once_for_three_dimensions(
    landing, store, written, monkeypatch
):
    monkeypatch.setattr(sieve, "MIN_ROWS", 1)
    inserted = warehouse.load_landed_dimensions(landing, store, star.DIMENSIONS[:3])
    assert [df.count() for df in inserted.values()] == [10, 1, 1]
    assert [name for name, plan in written.items() if "line_no" in plan] == []


@pytest.mark.parametrize("facts", [EVENT_FACTS, [FACT_VIEW]])
def test_large_batch_joins_only_potentially_invalid_payloads(
    landing, store, frame, monkeypatch, facts
):
    joined_msg_numbers = []

    def spy_validate(df, reference_dfs):
        joined_msg_numbers.extend(column(df.filter("payload IS NOT NULL"), "msg_no"))
        return messages.judge_parsed(df, reference_dfs)

    invalid_fields = [
        {name: value} for name in ("user_id", "content_id") for value in ("other", None)
    ]
    invalid_fields += [
        {"timestamp": ""},
        {"event_id": None},
        {"event_type": None},
        {"watch_seconds": "x"},
    ]
    invalid_rows = [message(n, **fields) for n, fields in enumerate(invalid_fields)]
    invalid_rows += [
        message(10, "ads", campaign_id="other"),
        message(11, "ads", campaign_id=None),
    ]
    # This payload is deliberately truncated.
    invalid_rows += [(12, "views", None, '{"event_id": ', minute(0))]
    message_rows = [*invalid_rows, message(13, "ads"), *map(message, range(14, 50))]
    rejected_rows = (
        invalid_rows if FACT_AD in facts else message_rows[: len(invalid_rows) + 1]
    )

    warehouse.load_landed_dimensions(landing, store)
    monkeypatch.setattr(sieve, "MIN_ROWS", 1)
    monkeypatch.setattr(loader, "judge_parsed", spy_validate)
    loader.MicroBatchLoader(store, [loader.quarantine], facts=facts).load(
        frame(MESSAGE_SCHEMA, message_rows)
    )
    assert joined_msg_numbers == [row[0] for row in rejected_rows]
    assert column(store.read("dead_letters"), "payload", "msg_no") == [
        row[3] for row in rejected_rows
    ]


def test_dead_letters_are_compressed_json_lines(store, frame):
    message_rows = [message(1), message(2, "ads")]
    dead_letters_df = frame(MESSAGE_SCHEMA, message_rows).selectExpr(
        "*", "'unknown_reference' AS reason"
    )
    store.replace("dead_letters", dead_letters_df)
    files = Path(store.root).glob("**/part-*")
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["payload"] for line in lines) == sorted(
        row[3] for row in message_rows
    )


def test_message_log_is_split_into_batches_without_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    batches = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    # The batches are out of order and span different numbers of partitions.
    log_df = spark.range(89, 29, -1, 6).union(spark.range(0, 30, 1, 1)).toDF("msg_no")
    stream_writer = feeds.replay_messages(log_df).writeStream.trigger(availableNow=True)
    batch_writer = stream_writer.foreachBatch(
        lambda batch_df, _: batches.append(column(batch_df, "msg_no"))
    )
    batch_writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert batches == [list(range(start, start + 30)) for start in (0, 30, 60)]
    assert plans and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("titles", [300, 1200])
def test_trend_fit_partition_size_stays_bounded_as_series_count_grows(
    spark, monkeypatch, titles
):
    monkeypatch.setattr(seasonality, "DAYS_PER_TASK", 1500)
    series_df = spark.range(titles * 30).selectExpr(
        "id DIV 30 AS entity",
        "DATE'2025-03-01' + int(id % 30) AS full_date",
        "1D AS value",
    )
    fitted_df = seasonality.fit_weekly_trend(series_df, ["entity"])
    rows = fitted_df.selectExpr("spark_partition_id() AS task", "fitted").collect()
    assert [row.fitted for row in rows] == [1] * titles * 30
    assert max(Counter(row.task for row in rows).values()) <= 3000


def test_engagement_and_churn_features_do_not_broadcast_user_keys(
    landing, store, written, monkeypatch
):
    warehouse.load_landed(landing, store, [FACT_VIEW, FACT_SUBSCRIPTION])
    build_marts(store, ["mart_engagement_daily"])
    assert "user_key" not in broadcast_columns(written["mart_engagement_daily"])

    monkeypatch.setattr(
        models, "churn_features", lambda users, subscriptions, mart: subscriptions
    )
    subscriptions_df = models.read_churn_features(store)
    assert "user_key" not in broadcast_columns(executed_plan(subscriptions_df))
    assert column(subscriptions_df, "user_id") == ["u1"]
