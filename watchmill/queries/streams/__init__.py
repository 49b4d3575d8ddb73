"""Queries that run the streaming jobs to completion on a replay of the landed messages."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from watchmill.functions.measures import total_seconds_or_zero
from watchmill.functions.sql import exprs
from watchmill.jobs import warehouse
from watchmill.jobs.marts import MART_FACTS, build_marts
from watchmill.operators.cleaning import with_source_file
from watchmill.operators.star import EVENT_FACTS, FACT_AD, FACT_VIEW, FACTS, Fact
from watchmill.plans.landed import Landed
from watchmill.plans.stored import Reports, read_fact
from watchmill.queries.defaults import FIRST_RUN, NOW
from watchmill.queries.warehouse import RESOLVED_COLUMNS
from watchmill.sources.landing import Landing
from watchmill.sources.store import Store
from watchmill.streaming import feeds, live_tables, loader, monitors, publisher
from watchmill.streaming.loader import MicroBatch, MicroBatchLoader, Step
from watchmill.toolkit.frames import union_all, with_global_aggregates
from watchmill.toolkit.scratch import materialize, create_scratch_folder
from watchmill.toolkit.session import run_concurrently

logger = logging.getLogger(__name__)


class _Replay:
    """Replay landed messages as a stream into a temporary warehouse preloaded from files.

    Without ``facts``, only the dimensions are loaded, which is enough to validate messages.
    """

    def __init__(self, landing: Landing, *facts: Fact):
        self.store = Store.temporary(landing.spark)
        self._facts = facts

        def load_warehouse() -> warehouse.NewRows:
            if facts:
                return warehouse.load_landed(landing, self.store, facts)
            return warehouse.load_landed_dimensions(landing, self.store)

        self.loaded, self._feed = run_concurrently(
            landing.spark,
            load_warehouse,
            lambda: feeds.replay_messages(landing.messages()),
        )

    def run(
        self,
        writers: Sequence[Step] = loader.WRITE_STEPS,
        followers: Sequence[Step] = (),
        checkpoint: str | None = None,
    ) -> Store:
        """Stream all messages through the steps, resuming from ``checkpoint`` if provided."""
        job = MicroBatchLoader(
            self.store, writers, followers, self._facts or EVENT_FACTS
        )
        job.drain(self._feed, checkpoint or create_scratch_folder(self.store.spark))
        return self.store


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both topics into the warehouse and return the outcome of each message."""
    replay = _Replay(Landing(spark, folder), *EVENT_FACTS)
    return replay.run(followers=[loader.record_outcomes]).read("message_outcomes")


def stream_view_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated view events inserted by the stream after the batch load."""
    return _read_streamed_rows(_run_view_stream(spark, folder), FACT_VIEW)


def stream_ad_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated ad events inserted by the stream after the batch load."""
    store = _Replay(Landing(spark, folder), FACT_AD).run([loader.insert_ads])
    return _read_streamed_rows(store, FACT_AD)


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected messages with their rejection reason and raw payload."""
    store = _Replay(Landing(spark, folder)).run([loader.quarantine])
    return store.read("dead_letters").select("msg_no", "topic", "reason", "payload")


def stream_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension after the stream adds dates missing from the batch files."""
    landed = Landed.at(spark, folder)
    replay = _Replay(landed.landing)
    cleaned = {fact: landed.cleaned(fact.source) for fact in FACTS}
    batch_dates = warehouse.insert_days(replay.store, cleaned)
    dates = replay.run([loader.extend_calendar]).read("dim_date")
    joined = dates.join(
        batch_dates.selectExpr("date_key", "true AS from_files"), "date_key", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (from_files)", "from_files IS NULL AS from_stream"
    )


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loader's cumulative processed and rejected counts at 25-message intervals."""
    store = _Replay(Landing(spark, folder)).run([], [monitors.update_progress])
    return monitors.read_progress(store)


def stream_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and dead letters per topic and hour, versus that hour in the prior week."""
    store = _Replay(Landing(spark, folder)).run([], [monitors.update_volume])
    return monitors.read_volume(store)


def stream_live_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed events and viewers per device in one-hour windows sliding every 15 minutes."""
    store = _run_view_stream(spark, folder, live_tables.update_audience)
    return live_tables.read_audience(store)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's streamed views with a 30-minute inactivity gap."""
    store = _run_view_stream(spark, folder, live_tables.update_visits)
    return live_tables.read_visits(store)


def stream_settled_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time and late streamed watch time per day and genre, flagging finalized days."""
    followers = (live_tables.update_day_watch_time, live_tables.update_arrival_clock)
    return live_tables.read_day_watch_time(_run_view_stream(spark, folder, *followers))


def stream_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily ad performance mart after merging in streamed ad events."""
    replay = _Replay(Landing(spark, folder), FACT_AD)
    build_marts(replay.store, ["mart_ad_performance"])
    store = replay.run([loader.insert_ads], [live_tables.update_ad_performance])
    return store.read("mart_ad_performance").drop("last_msg_no")


def stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery: crash after a micro-batch write, resume, then replay all messages.

    After each phase, the tables must contain every event and dead letter exactly once.
    """
    replay = _Replay(Landing(spark, folder), *EVENT_FACTS)
    checkpoint_dir = create_scratch_folder(spark)
    _crash_in_second_batch(replay, checkpoint_dir)
    return union_all(
        _count_stored_rows(replay.run(checkpoint=checkpoint)).selectExpr(
            f"'{phase}' AS phase", "*"
        )
        for phase, checkpoint in (("resumed", checkpoint_dir), ("replayed", None))
    )


def dead_letter_replay(
    spark: SparkSession, folder: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Stream into a stale warehouse, refresh it, then reprocess the dead letters."""
    landing = Landing(spark, folder)
    store = _Replay(landing.before(first_run), *EVENT_FACTS).run()
    warehouse.load_landed(landing, store, EVENT_FACTS)
    return loader.replay_dead_letters(store).drop("replayed_at")


def refresh_after_stream(
    spark: SparkSession, folder: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Run an initial load, the stream and a refresh, then aggregate views by date and writer."""
    landing = Landing(spark, folder)
    replay = _Replay(landing.before(first_run), FACT_VIEW)
    store = replay.run([loader.insert_views])
    warehouse.load_landed(landing, store, [FACT_VIEW])
    writer_expr = """
        CASE WHEN msg_no IS NOT NULL THEN 'stream'
             WHEN loaded_at = first_loaded_at THEN 'first_load' ELSE 'refresh' END
    """
    views = read_fact(store, FACT_VIEW)
    return (
        with_global_aggregates(
            views, replay.loaded[FACT_VIEW.name], first_loaded_at="max(loaded_at)"
        )
        .groupBy(*exprs("full_date", f"{writer_expr} AS writer"))
        .agg(
            *exprs(
                "count(*) AS view_count",
                f"{total_seconds_or_zero('watch_seconds')} AS total_watch_seconds",
            )
        )
    )


def live_dashboard(
    spark: SparkSession, folder: str, cpm_usd: Decimal = Decimal(5)
) -> DataFrame:
    """Snapshot the dashboard after the batch load, after streaming and after a mart rebuild.

    Streamed views are counted immediately; rates and revenue update only when marts are rebuilt.
    """
    replay = _Replay(Landing(spark, folder), *MART_FACTS)
    build_marts(replay.store, cpm_usd=cpm_usd)
    snapshots = [
        _snapshot_dashboard(replay.store, "batch"),
        _snapshot_dashboard(replay.run(), "streamed"),
    ]
    build_marts(replay.store, cpm_usd=cpm_usd)
    return union_all([*snapshots, _snapshot_dashboard(replay.store, "rebuilt")])


def publish_silver_events(
    spark: SparkSession,
    folder: str,
    start: datetime = NOW,
    rate: float = publisher.MESSAGES_PER_SECOND,
    seed: int = 0,
) -> DataFrame:
    """Publish all cleaned view and ad events as JSON, in random order and with new timestamps."""
    landed = Landed.at(spark, folder)
    store = Store.temporary(spark)
    for source in (fact.source for fact in EVENT_FACTS):
        store.replace(source.name, with_source_file(source, landed.cleaned(source)))
    inbox = f"{store.root}/inbox"
    logger.info(
        "published %d messages",
        publisher.publish_events(store, inbox, start, rate, seed),
    )
    return spark.read.parquet(inbox).selectExpr(
        "topic", "msg_key", "msg_no AS send_no", "received_at AS sent_at", "payload"
    )


def _snapshot_dashboard(store: Store, phase: str) -> DataFrame:
    kpis = Reports(store).dashboard_kpis()
    ads = store.read("mart_ad_performance")
    return materialize(
        with_global_aggregates(
            kpis, ads, assumed_cpm_usd="max(assumed_cpm_usd)"
        ).selectExpr(
            f"'{phase}' AS phase",
            "total_watch_hours",
            "total_views",
            "active_users",
            "completion_rate",
            "retention_day_over_day",
            "ad_fill_rate",
            "ctr",
            "estimated_revenue_usd",
            "assumed_cpm_usd",
        )
    )


def _run_view_stream(spark: SparkSession, folder: str, *followers: Step) -> Store:
    return _Replay(Landing(spark, folder), FACT_VIEW).run(
        [loader.insert_views], followers
    )


def _read_streamed_rows(store: Store, fact: Fact) -> DataFrame:
    streamed = read_fact(store, fact, *fact.dimensions).filter("msg_no IS NOT NULL")
    return streamed.selectExpr(
        fact.business_key, "msg_no", *RESOLVED_COLUMNS[fact], "source_file"
    )


def _crash_in_second_batch(replay: _Replay, checkpoint: str) -> None:
    """Fail the loader after it writes the second micro-batch but before the checkpoint commit."""
    written_offsets = []

    def inject_failure(batch: MicroBatch) -> None:
        written_offsets.append(batch.last_msg_no)
        if len(written_offsets) == 2:
            raise InterruptedError("stopped by the recovery drill")

    try:
        replay.run(followers=[inject_failure], checkpoint=checkpoint)
    except StreamingQueryException:
        if len(written_offsets) != 2:
            raise
    else:
        if len(written_offsets) >= 2:
            raise RuntimeError("the loader went on after the drill's crash")
        logger.warning("the stream has under two batches, so the drill crashed nothing")


def _count_stored_rows(store: Store) -> DataFrame:
    tables = {
        name: store.table(name) for name in ("fact_view", "fact_ad", "dead_letters")
    }
    return union_all(
        table.read().selectExpr(
            f"'{name}' AS store_name",
            "count(*) AS row_count",
            f"count(DISTINCT {table.spec.key[0]}) AS distinct_keys",
            "count(msg_no) AS streamed_rows",
        )
        for name, table in tables.items()
    )
