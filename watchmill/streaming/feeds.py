"""Streaming message sources: a Parquet folder, Kafka, or a replay of a stored message log."""

import time
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from watchmill.functions.sql import literal
from watchmill.operators.messages import VIEW_TOPIC
from watchmill.sources.schemas import MESSAGE_SCHEMA
from watchmill.toolkit.files import PARQUET_COMPRESSION_OPTIONS, Folder
from watchmill.toolkit.scratch import create_scratch_folder
from watchmill.toolkit.session import map_concurrently

REPLAY_BATCHES = 3
MIN_MESSAGES_PER_FILE = 4000
PLACEHOLDER_PATH = "cut/filler"
MAX_KAFKA_PARTITIONS = 2**15


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Stream messages from the Parquet files that arrive in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_messages(
    messages: DataFrame, batches: int = REPLAY_BATCHES, order_by: str = "msg_no"
) -> DataFrame:
    """Replay a stored message log as about ``batches`` micro-batches, ordered by ``order_by``.

    Each batch is a range of ``order_by``, written without a shuffle to about one file per core. The
    file source reads a fixed number of files per trigger, oldest first, so the files are given
    increasing modification times and batches with fewer files are padded with empty ones.
    """
    spark = messages.sparkSession
    folder = Folder(spark, create_scratch_folder(spark))
    percentiles = ", ".join(f"{i + 1} / {batches}" for i in range(batches))
    summary = messages.selectExpr(
        "count(*)", f"approx_percentile({order_by}, array({percentiles}))"
    )
    message_count, upper_bounds = summary.first()
    predicates = _range_predicates(order_by, sorted(set(upper_bounds or ()))[:-1])
    num_files = batches * spark.sparkContext.defaultParallelism
    options = PARQUET_COMPRESSION_OPTIONS | {
        "maxRecordsPerFile": max(message_count // num_files + 1, MIN_MESSAGES_PER_FILE)
    }

    def write_batch(batch_no: int) -> list[str]:
        writer = messages.filter(predicates[batch_no]).write.options(**options)
        writer.parquet(f"{folder.path}/cut/{batch_no}")
        return folder.paths(f"cut/{batch_no}/part-*")

    batch_files = map_concurrently(spark, write_batch, range(len(predicates)))
    start_millis = int(time.time() * 1000)
    files_per_batch = max(map(len, batch_files))
    folder.create("inbox")
    for batch_no, files in enumerate(batch_files):
        file_indices = range(
            batch_no * files_per_batch, (batch_no + 1) * files_per_batch
        )
        for file_index, path in zip_longest(
            file_indices, files, fillvalue=PLACEHOLDER_PATH
        ):
            if path == PLACEHOLDER_PATH:
                folder.publish_text(path, "")
            folder.move(
                path,
                f"inbox/part-{file_index:06d}.parquet",
                modified_millis=start_millis + file_index,
            )
    return read_folder_stream(
        spark, f"{folder.path}/inbox", files_per_batch, messages.schema.toDDL()
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    view_topic: str,
    ad_topic: str,
    **options: str,
) -> DataFrame:
    """Stream two Kafka topics from their earliest offsets. Requires Spark's Kafka connector."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": f"{view_topic},{ad_topic}",
        "startingOffsets": "earliest",
    }
    return parse_kafka_records(
        spark.readStream.load(format="kafka", **default_options | options), view_topic
    )


def parse_kafka_records(records: DataFrame, view_topic: str) -> DataFrame:
    """Convert Kafka records to messages.

    ``msg_no`` is derived from the offset, partition and topic, so it is deterministic and preserves
    the order of an event's duplicates. It is not monotonic across partitions, but nothing relies
    on that.
    """
    is_view = f"topic = {literal(view_topic)}"
    utc_timestamp = (
        "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ'1970-01-01')"
    )
    return records.selectExpr(
        f"(offset * {MAX_KAFKA_PARTITIONS} + partition) * 2 + int({is_view}) AS msg_no",
        f"IF({is_view}, '{VIEW_TOPIC}', 'ads') AS topic",
        "string(key) AS msg_key",
        "string(value) AS payload",
        f"{utc_timestamp} AS received_at",
        "partition AS partition_no",
    )


def _range_predicates(column: str, boundaries: list) -> list[str]:
    """Build predicates that split ``column`` at ascending ``boundaries``. Nulls match the first."""
    values = [
        f"{boundary}L" if isinstance(boundary, int) else literal(boundary)
        for boundary in boundaries
    ]
    lower_bounds = ["true", *(f"{column} > {value}" for value in values)]
    upper_bounds = [
        *(f"({column} <= {value} OR {column} IS NULL)" for value in values),
        "true",
    ]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]
