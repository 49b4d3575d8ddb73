"""Read-only access to the raw Parquet tables in the landing zone."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from watchmill.functions.sql import literal
from watchmill.functions.text import null_if_missing
from watchmill.sources import schemas
from watchmill.sources.schemas import Source
from watchmill.toolkit.files import Folder
from watchmill.toolkit.session import apply_defaults


@dataclass(frozen=True)
class Landing:
    """A directory containing ``users_raw.parquet``, ``views_raw.parquet`` and the other inputs."""

    spark: SparkSession
    folder: str
    landed_before: date | None = None

    def __post_init__(self):
        apply_defaults(self.spark)

    def before(self, cutoff_date: date) -> Self:
        """Return a copy that limits the six sources to rows landed before ``cutoff_date``."""
        return replace(self, landed_before=cutoff_date)

    def raw(self, source: Source) -> DataFrame:
        """Read all raw rows of a source."""
        return self._read(source.raw_name, source.landed_schema)

    def visible(self, source: Source) -> DataFrame:
        """Read the raw rows of a source, applying the ``landed_before`` cutoff if set."""
        if self.landed_before is None:
            return self.raw(source)
        return self.raw(source).filter(f"landed_on < {literal(self.landed_before)}")

    def lines(self, source: Source) -> DataFrame:
        """Read the ``visible`` rows of a source, converting missing-value tokens to null."""
        df = (
            self._spread(self.visible(source))
            if source.time_column
            else self.visible(source)
        )
        column_exprs = [
            f"{null_if_missing(column)} AS {column}" for column in source.columns
        ]
        return df.selectExpr("line_no", "landed_on", *column_exprs)

    def messages(self) -> DataFrame:
        return self._read("stream_messages", schemas.MESSAGE_SCHEMA)

    def alerts(self) -> DataFrame:
        return self._read("stored_alerts", schemas.ALERT_SCHEMA)

    def ack_requests(self) -> DataFrame:
        return self._read("ack_requests", schemas.ACK_REQUEST_SCHEMA)

    def notification_log(self) -> DataFrame:
        return self._read("notification_log", schemas.NOTIFICATION_LOG_SCHEMA)

    def run_log(self) -> DataFrame:
        return self._read("run_log", schemas.RUN_LOG_SCHEMA)

    def has_run_log(self) -> bool:
        return Folder(self.spark, self.folder).exists("run_log.parquet")

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition events if too few partitions would leave most cores idle during parsing."""
        parallelism = self.spark.sparkContext.defaultParallelism
        needs_repartition = df.rdd.getNumPartitions() * 2 < parallelism
        return df.repartition(parallelism, "line_no") if needs_repartition else df

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
