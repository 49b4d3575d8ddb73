"""The command line: run the batch or the stream on a store, and read its reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from watchmill.functions.times import utc_now
from watchmill.jobs import alerts, daily, marts
from watchmill.jobs.health import check_health
from watchmill.jobs.histories import merge_by_month, merge_batch
from watchmill.operators import histories
from watchmill.operators.health_checks import DEFAULT_LIMITS, Limits
from watchmill.plans.stored import Reports, read_run_log
from watchmill.sources.catalog import LAYER_BY_TABLE
from watchmill.sources.csv_files import DeliveredCsvLanding
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import (
    ACK_REQUEST_SCHEMA,
    NOTIFICATION_LOG_SCHEMA,
    SUBSCRIPTIONS,
)
from watchmill.sources.store import Store
from watchmill.streaming import feeds, live_tables, loader, monitors, publisher
from watchmill.toolkit.session import build_session

Arguments = argparse.Namespace
Command = Callable[[Store, Arguments], DataFrame | None]

REPORTS = sorted(name for name in vars(Reports) if not name.startswith("_"))
REPORT_OPTIONS = {
    "user_id": str,
    "content_id": str,
    "genre": str,
    "tier": str,
    "status": str,
    "alert_type": str,
    "severity": str,
    "limit": int,
    "offset": int,
    "window_minutes": int,
    "history_days": int,
}
LIVE_TABLES = {
    "audience": live_tables.read_audience,
    "sessions": live_tables.read_visits,
    "watch_time": live_tables.read_day_watch_time,
    "progress": monitors.read_progress,
    "volume": monitors.read_volume,
    "lag": monitors.read_lag,
}
MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchmill").setLevel(logging.INFO)
    result = arguments.command(Store(build_session(), arguments.store), arguments)
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def run(store: Store, arguments: Arguments) -> DataFrame:
    """Run the batch: clean, load, build and test the marts, run the models, raise alerts."""
    landing = _create_landing(store, arguments)
    daily.run_batch(
        landing, store, arguments.mode, arguments.run_id, arguments.retry_delay
    )
    return Reports(store).row_counts()


def stream(store: Store, arguments: Arguments) -> None:
    """Load live view and ad messages into the warehouse."""
    if arguments.kafka:
        feed = feeds.read_kafka_stream(store.spark, arguments.kafka, *arguments.topics)
    else:
        feed = feeds.read_folder_stream(store.spark, arguments.inbox)
    followers = (
        (*live_tables.POST_WRITE_STEPS, *monitors.FOLLOWERS)
        if arguments.live_tables
        else ()
    )
    job = loader.MicroBatchLoader(store, followers=followers)
    if arguments.drain:
        job.drain(feed, arguments.checkpoint)
    else:
        job.start(
            feed, arguments.checkpoint, processingTime=arguments.every
        ).awaitTermination()


def replay_dead_letters(store: Store, _: Arguments) -> DataFrame:
    """Retry the rejected messages against the warehouse as it now stands."""
    return loader.replay_dead_letters(store, live_tables.get_post_write_steps(store))


def lookback(store: Store, arguments: Arguments) -> None:
    """Recompute only the newest days of the watch-time mart."""
    marts.refresh_watch_time(
        store, marts.lookback_start(arguments.last_run, arguments.days)
    )


def merge_histories(store: Store, arguments: Arguments) -> None:
    """Merge subscription status reports, and today's alerts, into their histories."""
    reports = histories.clean_status_updates(
        _create_landing(store, arguments).lines(SUBSCRIPTIONS)
    )
    merge_by_month(store, histories.SUBSCRIPTION_HISTORY, reports)
    raised = store.read("alerts")
    if raised_on := raised.selectExpr("date(max(triggered_at))").first()[0]:
        merge_batch(store, histories.ALERT_HISTORY, raised, raised_on)


def acknowledge(store: Store, arguments: Arguments) -> DataFrame:
    """Apply a Parquet table of acknowledgement requests to the alerts."""
    requests = store.spark.read.schema(ACK_REQUEST_SCHEMA).parquet(arguments.requests)
    alerts.acknowledge(store, requests)
    return store.read("ack_outcomes").join(requests, "request_id", "left_semi")


def record_notifications(store: Store, arguments: Arguments) -> DataFrame:
    """Apply a Parquet log of the message sender to the alerts, and show what is left to send."""
    log = store.spark.read.schema(NOTIFICATION_LOG_SCHEMA).parquet(arguments.log)
    alerts.record_notifications(store, log)
    return Reports(store).pending_notifications()


def publish(store: Store, arguments: Arguments) -> None:
    """Write the silver views and ads as messages, for another store's stream to read."""
    start = arguments.start or utc_now()
    count = publisher.publish_events(
        store, arguments.inbox, start, arguments.rate, arguments.seed
    )
    print(f"published {count} messages")


def check(store: Store, arguments: Arguments) -> DataFrame:
    """Run the health checks and store their results."""
    limits = Limits(
        min_views=arguments.min_views, max_age_hours=arguments.max_age_hours
    )
    return check_health(store, read_run_log(store), utc_now(), limits)


def report(store: Store, arguments: Arguments) -> DataFrame:
    """Read a report."""
    build = getattr(Reports(store, arguments.now), arguments.name)
    options = {
        name: value for name, value in vars(arguments).items() if name in REPORT_OPTIONS
    }
    if unknown := options.keys() - inspect.signature(build).parameters.keys():
        raise SystemExit(f"{arguments.name} takes no {', '.join(sorted(unknown))}")
    return build(**options)


def live(store: Store, arguments: Arguments) -> DataFrame:
    """Read one of the tables that the stream keeps with --live-tables."""
    return LIVE_TABLES[arguments.name](store)


def read(store: Store, arguments: Arguments) -> DataFrame:
    """Read a stored table."""
    return store.read(arguments.table)


def compact(store: Store, arguments: Arguments) -> None:
    """Rewrite a table's many small writes as one, and print the folders that it no longer uses."""
    table = store.table(arguments.table)
    table.compact()
    print(*table.expired_paths(), sep="\n")


def _create_landing(store: Store, arguments: Arguments) -> Landing:
    return (DeliveredCsvLanding if arguments.csv else Landing)(
        store.spark, arguments.landing
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def options_of(
        command: Command, reads_landing: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        options.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
        options.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        if reads_landing:
            options.add_argument(
                "--landing", required=True, help="folder of the raw sources"
            )
            options.add_argument(
                "--csv", action="store_true", help="the sources are CSV files"
            )
        return options

    options = options_of(run, reads_landing=True)
    options.add_argument("mode", choices=daily.MODES)
    options.add_argument(
        "--run-id", help="names the run; the id of a failed run resumes it"
    )
    options.add_argument("--retry-delay", type=float, default=daily.RETRY_DELAY_SECONDS)

    options = options_of(stream)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--inbox", help="folder that receives Parquet files of messages"
    )
    source.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    options.add_argument(
        "--topics", nargs=2, default=["views", "ads"], metavar=("VIEWS", "ADS")
    )
    options.add_argument(
        "--checkpoint", required=True, help="folder of the saved progress"
    )
    options.add_argument("--every", default="15 seconds", help="time between batches")
    options.add_argument(
        "--drain", action="store_true", help="stop when nothing is left"
    )
    options.add_argument(
        "--live-tables", action="store_true", help="also keep running totals"
    )

    options_of(replay_dead_letters)
    options_of(merge_histories, reads_landing=True)
    options_of(live).add_argument("name", choices=LIVE_TABLES)
    options_of(acknowledge).add_argument("requests")
    options_of(record_notifications).add_argument("log")

    options = options_of(publish)
    options.add_argument("inbox", help="new folder for the message files")
    options.add_argument(
        "--start", type=datetime.fromisoformat, help="time of the first message"
    )
    options.add_argument("--rate", type=float, default=publisher.MESSAGES_PER_SECOND)
    options.add_argument("--seed", type=int, default=0)

    options = options_of(lookback)
    options.add_argument(
        "last_run", type=date.fromisoformat, help="day of the mart's last update"
    )
    options.add_argument("--days", type=int, default=marts.LOOKBACK_DAYS)

    options = options_of(check)
    options.add_argument("--min-views", type=int, default=DEFAULT_LIMITS.min_views)
    options.add_argument(
        "--max-age-hours", type=float, default=DEFAULT_LIMITS.max_age_hours
    )

    options = options_of(report)
    options.add_argument("name", choices=REPORTS)
    options.add_argument(
        "--now", type=datetime.fromisoformat, help="take the report as of then"
    )
    for name, kind in REPORT_OPTIONS.items():
        options.add_argument(
            f"--{name.replace('_', '-')}", type=kind, default=argparse.SUPPRESS
        )

    for command in (read, compact):
        options_of(command).add_argument("table", choices=LAYER_BY_TABLE)
    return parser
