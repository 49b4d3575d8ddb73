"""Publish stored silver events as messages, to replay historical data through the stream."""

from datetime import datetime

from pyspark.sql import DataFrame

from watchmill.functions.sql import literal
from watchmill.operators.messages import IS_VIEW
from watchmill.sources.schemas import ADS, VIEWS, Source
from watchmill.sources.store import Store
from watchmill.toolkit.files import PARQUET_COMPRESSION_OPTIONS
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.ranking import with_running_totals

MESSAGES_PER_SECOND = 2.0
# Number of leading hash bits used to bucket messages evenly, without sampling or materializing.
BUCKET_BITS = 14


def publish_events(
    store: Store,
    output_path: str,
    start_time: datetime,
    rate: float = MESSAGES_PER_SECOND,
    seed: int = 0,
) -> int:
    """Write all silver view and ad events to the new folder ``output_path`` and return the count.

    The order is pseudorandom and determined only by ``seed``. Messages are numbered from 1 and
    timestamped as if sent from ``start_time`` at ``rate`` per second; the write is not throttled.
    """
    if rate <= 0:
        raise ValueError("rate must be positive")
    events = union_all(_read_events(store, source) for source in (VIEWS, ADS))
    hashed = events.selectExpr("*", f"xxhash64({seed:d}, topic, msg_key) AS draw")
    bucketed = hashed.selectExpr("*", f"shiftright(draw, {64 - BUCKET_BITS}) AS band")
    numbered = with_running_totals(
        bucketed, ["draw", "topic", "msg_key"], {"msg_no": "1"}
    )
    sent_at = (
        f"{literal(start_time)} + INTERVAL 1 SECOND * ((msg_no - 1) / {float(rate)!r}D)"
    )
    timestamp_expr = (
        "concat(replace(string(received_at), ' ', 'T'), '+00:00') AS timestamp"
    )
    view_payload, ad_payload = (
        f"to_json(struct({source.name}.*, {timestamp_expr}))" for source in (VIEWS, ADS)
    )
    numbered.selectExpr("*", f"{sent_at} AS received_at").selectExpr(
        "msg_no",
        "topic",
        "msg_key",
        f"IF({IS_VIEW}, {view_payload}, {ad_payload}) AS payload",
        "received_at",
    ).write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(output_path)
    return store.spark.read.parquet(output_path).count()


def _read_events(store: Store, source: Source) -> DataFrame:
    events = store.read(source.name).drop(
        "event_timestamp", "source_file", "ingested_at"
    )
    return events.selectExpr(
        f"{literal(source.name)} AS topic",
        f"{source.key} AS msg_key",
        f"struct(*) AS {source.name}",
    )
