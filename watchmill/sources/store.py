"""Versioned table storage built on Spark's standard file reader and writer.

Spark's overwrite mode deletes a table before writing the new data, and its append mode is not
atomic. Each write therefore goes to new monthly or daily partition directories and is committed by
a small version manifest listing the active partitions. Readers never see a failed write, a job can
overwrite the table it is reading, and nothing is deleted. A table must have only one writer at a
time.
"""

import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cache, lru_cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchmill.functions.sql import literal
from watchmill.functions.times import date_key, month_key, utc_now
from watchmill.sources.catalog import LAYER_BY_TABLE, LAYERS, TableSpec
from watchmill.toolkit.files import (
    PARQUET_COMPRESSION_OPTIONS,
    JSON_COMPRESSION_OPTIONS,
    Folder,
)
from watchmill.toolkit.frames import create_empty_df, row_counts, union_all
from watchmill.toolkit.scratch import cached, create_scratch_folder
from watchmill.toolkit.sieve import BloomFilter, should_use_bloom_filter

FILE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
COMPRESSION_OPTIONS = {
    "parquet": PARQUET_COMPRESSION_OPTIONS,
    "json": JSON_COMPRESSION_OPTIONS,
}
DATA_COLUMNS = "* EXCEPT (write_id, month_key, day_key)"
UNDATED_PARTITION = 0


class Table:
    """A table snapshot taken at construction, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._version = max(map(int, self._folder.names("_versions/*")), default=0)
        manifest = (
            self._folder.read_text(_version_file(self._version))
            if self._version
            else ""
        )
        self._parts = manifest.split()

    @property
    def exists(self) -> bool:
        return self._version > 0

    def is_large(self) -> bool:
        return bool(self._parts) and should_use_bloom_filter(self.read().count())

    def read(
        self, since: date | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by ``since`` (inclusive) and ``days`` (YYYYMMDD).

        Partitions are pruned before file listing. A table that was never written reads as empty.
        """
        parts, predicates = self._parts, []
        if since is not None:
            first_day = int(f"{since:%Y%m%d}")
            parts = [
                part
                for part in parts
                if _get_partition_period(part) >= self._period(first_day)
            ]
            predicates += [
                f"day_key >= {first_day}",
                f"{self.spec.dated_by} >= {literal(since)}",
            ]
        if days is not None:
            periods = set(map(self._period, days))
            parts = [part for part in parts if _get_partition_period(part) in periods]
            predicates.append(_in_predicate("day_key", [f"{day:d}" for day in days]))
        return self._rows(parts, *predicates)

    def look_up(self, keys: Collection[str]) -> DataFrame:
        """Look up rows for a small set of ``keys``, using Bloom filters to skip row groups."""
        (key_col,) = self.spec.key
        return self._rows(
            self._parts, _in_predicate(key_col, [literal(key) for key in keys])
        )

    def last_write(self) -> DataFrame:
        """Return the rows stored by the latest write."""
        latest = max(map(_get_write_dir, self._parts), default=None)
        return self._rows(
            [part for part in self._parts if _get_write_dir(part) == latest]
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._publish(self._write(self._conformed(df)))
        return self.read()

    def clear(self) -> None:
        self._publish([])

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        new_parts = self._write(self._conformed(df))
        self._publish(self._parts + new_parts)
        return self._rows(new_parts)

    def unseen(self, df: DataFrame, since: date | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table.

        A large table's keys are never broadcast. A key-only anti join first builds a Bloom filter,
        so only potentially new rows are shuffled, and none if every key already exists.
        """
        key = list(self.spec.key)
        existing = self.read(since).select(*key)
        if self._parts and len(key) == 1 and should_use_bloom_filter(existing.count()):
            bloom = BloomFilter.of(
                df.select(*key).join(existing.hint("merge"), key, "left_anti")
            )
            df = bloom.keep(df, *key)
            existing = bloom.keep(existing, *key).hint("merge")
        return df.join(existing, key, "left_anti")

    def insert_unseen(self, df: DataFrame, since: date | None = None) -> DataFrame:
        """Insert and return the rows of ``df`` with new keys. Existing rows are never updated."""
        return self.append(self.unseen(df, since))

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert ``df`` by key and delete any other existing rows whose key is in ``replacing``.

        Affected monthly or daily partitions are rewritten, or the whole table if unpartitioned.
        """
        key, date_col = self.spec.key, self.spec.dated_by
        if not key or date_col not in (None, *key):
            raise ValueError(f"rows of {self._folder.path} can't be updated by key")
        with cached(self._conformed(df)) as changes:
            inputs = (changes,) if replacing is None else (changes, replacing)
            delete_keys, periods = union_all(frame.select(*key) for frame in inputs), {
                UNDATED_PARTITION
            }
            if date_col:
                days = delete_keys.selectExpr(
                    f"coalesce({date_key(date_col)}, {UNDATED_PARTITION})"
                ).distinct()
                periods = {self._period(day_key) for (day_key,) in days.collect()}
            existing = self._rows(
                [part for part in self._parts if _get_partition_period(part) in periods]
            )
            delete_keys = delete_keys.toDF(*(f"outgoing_{name}" for name in key))
            join_condition = F.expr(
                " AND ".join(f"{name} <=> outgoing_{name}" for name in key)
            )
            merged = existing.join(
                delete_keys, join_condition, "left_anti"
            ).unionByName(changes)
            new_parts = self._write(
                merged if self.spec.clustered else merged.hint("rebalance")
            )
        self._publish(
            [part for part in self._parts if _get_partition_period(part) not in periods]
            + new_parts
        )

    def compact(self) -> None:
        """Compact multiple small writes into one."""
        if len(set(map(_get_write_dir, self._parts))) > 1:
            self._publish(self._write(self.read()))

    def expired_paths(self) -> list[str]:
        """Return the paths of fully superseded or failed writes that a retention job may delete."""
        next_prefix = _write_prefix(self._version + 1)
        unreferenced = set(self._folder.names("write_id=*")) - set(
            map(_get_write_dir, self._parts)
        )
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(unreferenced)
            if name < next_prefix
        ]

    def _period(self, day_key: int) -> int:
        return day_key if self.spec.daily_folders else day_key // 100

    def _rows(self, parts: list[str], *predicates: str) -> DataFrame:
        df = _scan_partitions(self.spark, self.spec, self._folder.path, *parts)
        return (df.filter(" AND ".join(predicates)) if predicates else df).selectExpr(
            DATA_COLUMNS
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        schema = _parse_schema(self.spec.schema)
        timestamp_expr = f"{literal(utc_now())} AS {self.spec.stamp}"
        columns = (
            timestamp_expr if name == self.spec.stamp else name for name in schema.names
        )
        return df.selectExpr(*columns).to(schema)

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new directory and return the partition paths written."""
        write_dir, partition_cols = (
            f"{_write_prefix(self._version + 1)}-{uuid.uuid4().hex[:12]}",
            [],
        )
        if date_col := self.spec.dated_by:
            key_exprs = (
                f"{month_key(date_col)} AS month_key",
                f"{date_key(date_col)} AS day_key",
            )
            df = df.selectExpr("*", *key_exprs)
            if self.spec.clustered:
                df = df.hint("rebalance", "day_key")
                df = df.sortWithinPartitions("month_key", "day_key", date_col)
            partition_cols = (
                ["month_key", "day_key"] if self.spec.daily_folders else ["month_key"]
            )
        path = f"{self._folder.path}/{write_dir}"
        options = FILE_OPTIONS | (
            _bloom_options(*self.spec.key) if self.spec.looked_up else {}
        )
        options |= (
            COMPRESSION_OPTIONS[self.spec.file_format] if self.spec.packed else {}
        )
        df.write.save(
            path, self.spec.file_format, partitionBy=partition_cols or None, **options
        )
        return self._folder.paths(
            "/".join([write_dir, *(f"{col}=*" for col in partition_cols)])
        )

    def _publish(self, parts: list[str]) -> None:
        if parts != self._parts or not self.exists:
            self._folder.publish_text(
                _version_file(self._version + 1), "\n".join(parts)
            )
            self._version += 1
            self._parts = parts


@dataclass(frozen=True)
class Store:
    """The tables defined in ``catalog``, stored under ``root`` as ``layer/name``."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store scoped to the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, name: str) -> Table:
        layer = LAYER_BY_TABLE[name]
        return Table(self.spark, f"{self.root}/{layer}/{name}", LAYERS[layer][name])

    def read(self, name: str, since: date | None = None) -> DataFrame:
        return self.table(name).read(since)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).replace(df)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        return row_counts({name: self.read(name) for name in names})


@lru_cache(maxsize=64)
def _scan_partitions(
    spark: SparkSession, spec: TableSpec, path: str, *parts: str
) -> DataFrame:
    """Read the given partitions. Partitions are immutable, so the file listing can be cached."""
    schema = f"{spec.schema}, write_id STRING, month_key INT, day_key INT"
    if not parts:
        return create_empty_df(spark, schema)
    partition_paths = [f"{path}/{part}" for part in parts]
    return spark.read.load(
        partition_paths, spec.file_format, schema, basePath=path, **FILE_OPTIONS
    )


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _in_predicate(column: str, literals: list[str]) -> str:
    return f"{column} IN ({', '.join(literals)})" if literals else "false"


def _bloom_options(column: str) -> dict[str, str]:
    """Return Parquet writer options for Bloom filters of 1 KB to 4 MB on ``column``.

    The false positive rate is low enough to skip row groups when looking up 1,000 keys at once.
    """
    return {
        "parquet.block.row.count.limit": "500000",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "13",
        f"parquet.bloom.filter.fpp#{column}": "0.000001",
    }


def _get_partition_period(part: str) -> int:
    """Parse the month (YYYYMM) or day (YYYYMMDD) from a partition path."""
    value = part.rpartition("=")[2]
    return int(value) if value.isdigit() else UNDATED_PARTITION


def _get_write_dir(part: str) -> str:
    return part.partition("/")[0]


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}"


def _write_prefix(version: int) -> str:
    return f"write_id=v{version:010d}"
