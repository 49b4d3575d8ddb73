"""Load streamed events into the warehouse with effectively-once semantics.

Spark commits a batch to the checkpoint only after it is written, so a crash redelivers the batch.
Every write here is idempotent and skips rows that are already stored, which makes redelivery, and
even a full replay of the stream, safe.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchmill.functions.times import date_key
from watchmill.operators import star
from watchmill.operators.messages import (
    IS_VIEW,
    filter_accepted,
    judge_parsed,
    parse,
    prune_payloads,
    find_new_events,
)
from watchmill.operators.star import EVENT_FACTS, FACT_AD, FACT_VIEW, Fact
from watchmill.sources.store import Store, Table
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.scratch import cached
from watchmill.toolkit.session import map_concurrently
from watchmill.toolkit.sieve import BloomFilter, should_use_bloom_filter

# Maximum total size of ids pushed down into a fact table scan; more would match most Bloom filters.
LOOKUP_BYTES = 64 << 10
# No fact table uses these user and content attributes, so drop them before joining and caching.
UNUSED_ATTRIBUTES = ("subscription_type", *star.DIM_CONTENT.attributes)


@dataclass(frozen=True)
class MicroBatch:
    """Validated messages, with batch statistics that steps use to prune unaffected stored rows.

    ``id_bytes`` is the total size of the accepted events' ids; ``views`` and ``ads`` count those
    events. Days are YYYYMMDD date keys: the message arrival dates and the accepted events' dates.
    """

    store: Store
    messages: DataFrame
    first_msg_no: int
    last_msg_no: int
    last_received_at: datetime
    id_bytes: int
    views: int
    ads: int
    rejected: int
    arrival_days: list[int]
    view_days: list[int]
    ad_days: list[int]

    @property
    def msg_no_range(self) -> str:
        return f"msg_no BETWEEN {self.first_msg_no}L AND {self.last_msg_no}L"

    def days_of(self, fact: Fact) -> list[int]:
        return self.view_days if fact == FACT_VIEW else self.ad_days

    def not_yet_in(self, table: Table, df: DataFrame) -> DataFrame:
        """Return rows whose ``msg_no`` is not in ``table``. Assumes arrival dates never change."""
        existing = table.read(days=self.arrival_days if table.spec.dated_by else None)
        return df.join(existing.filter(self.msg_no_range), "msg_no", "left_anti")

    def outcomes(self) -> DataFrame:
        """Return the messages with their ``outcome``: inserted, duplicate or dead_letter."""
        stored_msg_nos = union_all(self._stored_msg_nos(fact) for fact in EVENT_FACTS)
        outcome_expr = """
            CASE WHEN reason IS NOT NULL THEN 'dead_letter'
                 WHEN is_stored THEN 'inserted' ELSE 'duplicate' END
        """
        flagged = self.messages.join(
            stored_msg_nos.selectExpr("*", "true AS is_stored"), "msg_no", "left"
        )
        return flagged.selectExpr("* EXCEPT (is_stored)", f"{outcome_expr} AS outcome")

    def _stored_msg_nos(self, fact: Fact) -> DataFrame:
        existing = self.store.table(fact.name).read(days=self.days_of(fact))
        return existing.filter(self.msg_no_range).select("msg_no")


Step = Callable[[MicroBatch], None]


def insert_views(batch: MicroBatch) -> None:
    _insert_events(batch, FACT_VIEW)


def insert_ads(batch: MicroBatch) -> None:
    _insert_events(batch, FACT_AD)


def extend_calendar(batch: MicroBatch) -> None:
    """Insert any accepted event dates that are missing from the date dimension."""
    table = batch.store.table("dim_date")
    date_keys = {*batch.view_days, *batch.ad_days}
    if date_keys - {key for (key,) in table.read().select("date_key").collect()}:
        events = batch.messages.filter("reason IS NULL")
        table.insert_unseen(star.build_date_dimension([(events, "event_timestamp")]))


def quarantine(batch: MicroBatch) -> None:
    """Append rejected messages, with payload and reason, to the dead-letter table (JSON Lines)."""
    if batch.rejected:
        _append_once(batch, "dead_letters", batch.messages.filter("reason IS NOT NULL"))


def record_outcomes(batch: MicroBatch) -> None:
    """Record the processing outcome of every message."""
    outcomes = batch.outcomes().selectExpr(
        "msg_no", "topic", "outcome", "IF(reason IS NULL, event_key, NULL) AS event_key"
    )
    _append_once(batch, "message_outcomes", outcomes)


WRITE_STEPS = (insert_views, insert_ads, extend_calendar, quarantine)


@dataclass(frozen=True)
class MicroBatchLoader:
    """Validates each batch against the dimensions of ``facts``, then runs steps in two phases.

    ``writers`` store the batch; ``followers`` are the post-write steps. Dimensions are reloaded for
    every batch, so the stream picks up users and titles added by a concurrent refresh. If ``facts``
    omits the ad fact, no campaigns are loaded and every ad is rejected.
    """

    store: Store
    writers: Sequence[Step] = WRITE_STEPS
    followers: Sequence[Step] = ()
    facts: Sequence[Fact] = EVENT_FACTS

    def start(
        self, stream: DataFrame, checkpoint: str, **trigger_options
    ) -> StreamingQuery:
        """Start loading ``stream``, resuming from ``checkpoint`` if it has saved progress."""
        writer = stream.writeStream.foreachBatch(
            lambda messages, _: self.load(messages)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=checkpoint)

    def drain(self, stream: DataFrame, checkpoint: str) -> None:
        """Load all data currently available in ``stream`` in micro-batches, then stop."""
        self.start(stream, checkpoint, availableNow=True).awaitTermination()

    def load(self, messages: DataFrame) -> None:
        """Load one batch of messages."""
        with cached(parse(messages)) as parsed:
            if not (message_count := parsed.count()):
                return
            lookups = star.build_key_lookups(
                star.get_dimensions(self.facts), self.store.read
            )
            prepared = (
                prune_payloads(parsed, lookups)
                if should_use_bloom_filter(message_count)
                else parsed
            )
            # Semi-join on the batch's ids so a small batch scans each dimension without shuffling it.
            for join_key in lookups.keys() & parsed.columns:
                lookup = lookups[join_key].drop(*UNUSED_ATTRIBUTES)
                lookups[join_key] = lookup.join(
                    parsed.select(join_key), join_key, "left_semi"
                )
            with cached(judge_parsed(prepared, lookups)) as validated:
                batch = MicroBatch(self.store, validated, **_bounds(validated))
                for steps in (self.writers, self.followers):
                    map_concurrently(self.store.spark, lambda step: step(batch), steps)


def replay_dead_letters(store: Store, followers: Sequence[Step] = ()) -> DataFrame:
    """Revalidate the dead letters and return the outcome of each.

    Messages whose user, title or campaign has since been loaded go to the fact tables; the rest
    remain dead letters with an updated reason. The ``followers`` process the recovered events
    before the dead-letter table is overwritten, so a failed replay is safe to retry.
    """

    def finalize_replay(batch: MicroBatch) -> None:
        map_concurrently(store.spark, lambda step: step(batch), followers)
        store.replace(
            "replay_outcomes",
            batch.outcomes().selectExpr("*", "reason AS final_reason"),
        )
        dead_letters.replace(batch.messages.filter("reason IS NOT NULL"))

    dead_letters = store.table("dead_letters")
    store.table("replay_outcomes").clear()
    loader = MicroBatchLoader(
        store, (insert_views, insert_ads, extend_calendar), followers=[finalize_replay]
    )
    loader.load(dead_letters.read().withColumnRenamed("reason", "first_reason"))
    return store.read("replay_outcomes")


def _bounds(validated: DataFrame) -> dict:
    event_days = f"collect_set({date_key('event_timestamp')})"
    stats = validated.selectExpr(
        "min(msg_no) AS first_msg_no",
        "max(msg_no) AS last_msg_no",
        "max(received_at) AS last_received_at",
        "sum(IF(reason IS NULL, octet_length(event_key), 0)) AS id_bytes",
        f"count_if(reason IS NULL AND {IS_VIEW}) AS views",
        f"count_if(reason IS NULL AND NOT {IS_VIEW}) AS ads",
        "count(reason) AS rejected",
        f"collect_set({date_key('received_at')}) AS arrival_days",
        f"{event_days} FILTER (WHERE reason IS NULL AND {IS_VIEW}) AS view_days",
        f"{event_days} FILTER (WHERE reason IS NULL AND NOT {IS_VIEW}) AS ad_days",
    )
    return stats.first().asDict()


def _insert_events(batch: MicroBatch, fact: Fact) -> None:
    if not batch.days_of(fact):
        return
    table = batch.store.table(fact.name)
    event_keys = filter_accepted(fact, batch.messages).select("event_key")
    if batch.id_bytes <= LOOKUP_BYTES:
        existing = table.look_up(
            event_keys.selectExpr("collect_set(event_key)").first()[0]
        )
    else:
        # Without a Bloom filter, each batch too large to broadcast would shuffle every stored id.
        bloom_filter = BloomFilter.of(
            event_keys, at_most=batch.views if fact == FACT_VIEW else batch.ads
        )
        existing = bloom_filter.keep(table.read(), fact.business_key)
    table.append(
        star.with_date_key(fact, find_new_events(fact, batch.messages, existing))
    )


def _append_once(batch: MicroBatch, name: str, df: DataFrame) -> None:
    table = batch.store.table(name)
    table.append(batch.not_yet_in(table, df))
