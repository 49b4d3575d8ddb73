"""Monitoring tables for stream progress, lag and volume. Messages may arrive in any order.

A source may add ``partition_no`` and ``consumed_at`` to its messages. If absent, they default to
partition 0 and the time the batch is loaded.
"""

from pyspark.sql import DataFrame

from watchmill.functions.sql import exprs, literal
from watchmill.functions.times import seconds_between, time_bucket_start, utc_now
from watchmill.sources.store import Store
from watchmill.streaming.loader import MicroBatch
from watchmill.toolkit.frames import with_global_aggregates
from watchmill.toolkit.ranking import assign_range_buckets, with_running_totals
from watchmill.toolkit.scratch import cached

PROGRESS_INTERVAL = 25
BASELINE_DAYS = 7


def update_progress(batch: MicroBatch) -> None:
    """Append each new message to the progress table, with running message and rejection counts."""
    table = batch.store.table("progress")
    defaults = {"partition_no": "0", "consumed_at": literal(utc_now())}
    new_messages = batch.not_yet_in(table, batch.messages).selectExpr(
        "msg_no",
        "topic",
        "received_at",
        "reason IS NOT NULL AS is_rejected",
        *(
            name if name in batch.messages.columns else f"{value} AS {name}"
            for name, value in defaults.items()
        ),
    )
    order_by = ["consumed_at", "msg_no"]
    with cached(assign_range_buckets(new_messages, order_by)) as bucketed:
        progress = with_global_aggregates(
            with_running_totals(
                bucketed, order_by, {"seen": "1", "rejected": "int(is_rejected)"}
            ),
            table.last_write(),
            seen_before="coalesce(max(messages_seen), 0)",
            rejected_before="coalesce(max(dead_lettered), 0)",
        ).selectExpr(
            "*",
            "seen_before + seen AS messages_seen",
            "rejected_before + rejected AS dead_lettered",
        )
        table.append(progress)


def read_progress(store: Store) -> DataFrame:
    """Return the running counts every ``PROGRESS_INTERVAL`` messages and at the latest message."""
    table = store.table("progress")
    progress = with_global_aggregates(
        table.read(), table.last_write(), newest="max(messages_seen)"
    )
    snapshots = progress.filter(
        f"messages_seen % {PROGRESS_INTERVAL} = 0 OR messages_seen = newest"
    )
    processed_expr = "messages_seen - dead_lettered AS processed"
    return snapshots.selectExpr(
        "messages_seen", "msg_no AS last_msg_no", processed_expr, "dead_lettered"
    )


def update_volume(batch: MicroBatch) -> None:
    """Run ``update_progress``, then recompute message counts for the batch's arrival hours."""
    update_progress(batch)
    table = batch.store.table("hourly_volume")
    hour_expr = f"{time_bucket_start('received_at', 60)} AS hour_start"
    progress = batch.store.table("progress").read(days=batch.arrival_days)
    counts = (
        progress.selectExpr(
            "*", hour_expr, f"{time_bucket_start('consumed_at', 60)} AS consumed_hour"
        )
        .join(
            batch.messages.selectExpr(hour_expr).distinct(), "hour_start", "left_semi"
        )
        .groupBy(*table.spec.key)
        .agg(
            *exprs(
                "count(*) AS message_count",
                "count_if(is_rejected) AS dead_letter_count",
                "min(received_at) AS first_received_at",
            )
        )
    )
    table.upsert(counts)


def read_lag(store: Store) -> DataFrame:
    """Return offsets, consumer lag and mean throughput per topic and partition.

    Values are as of the end of each hour with traffic. A message is only recorded once it is
    consumed, so the lag for recent hours can still increase.
    """
    hourly_volume = store.read("hourly_volume")
    deltas_expr = """stack(2,
        hour_start, message_count, 0L, 0L,
        consumed_hour, 0L, message_count, dead_letter_count
    ) AS (hour, produced, consumed, rejected)"""
    running_window = "OVER (PARTITION BY topic, partition_no ORDER BY hour)"
    offsets = hourly_volume.selectExpr("topic", "partition_no", deltas_expr).selectExpr(
        "topic",
        "partition_no",
        "hour AS hour_start",
        f"sum(produced) {running_window} AS end_offset",
        f"sum(consumed) {running_window} AS committed_offset",
        f"sum(produced - consumed) {running_window} AS consumer_lag",
        f"sum(rejected) {running_window} AS dead_lettered",
        f"sum(consumed - rejected) {running_window} AS processed",
    )
    elapsed_seconds = seconds_between("began_at", "(hour_start + INTERVAL 1 HOUR)")
    return with_global_aggregates(
        offsets.distinct(), hourly_volume, began_at="min(first_received_at)"
    ).selectExpr(
        "* EXCEPT (began_at)",
        f"committed_offset / double({elapsed_seconds}) AS messages_per_second",
    )


def read_volume(store: Store) -> DataFrame:
    """Compare hourly message counts with the mean for the same hour on the preceding days.

    Hours without messages count as 0. The baseline is null until a topic has ``BASELINE_DAYS``
    days of history.
    """
    lookback = f"INTERVAL {BASELINE_DAYS} DAYS"
    baseline_window = f"""OVER (PARTITION BY topic, hour(hour_start) ORDER BY hour_start
        RANGE BETWEEN {lookback} PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
    has_enough_history = (
        f"hour_start - {lookback} >= min(hour_start) OVER (PARTITION BY topic)"
    )
    mean = f"coalesce(sum(message_count) {baseline_window}, 0) / {BASELINE_DAYS}"
    baseline = f"IF({has_enough_history}, {mean}, NULL)"
    return (
        store.read("hourly_volume")
        .groupBy("topic", "hour_start")
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("message_count", "dead_letter_count")
                )
            )
        )
        .selectExpr("*", f"{baseline} AS baseline_count")
        .selectExpr("*", "try_divide(message_count, baseline_count) AS volume_ratio")
    )


FOLLOWERS = (update_volume,)
