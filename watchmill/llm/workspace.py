"""Store intermediate tables of multi-step jobs in the cluster's shared checkpoint folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from watchmill.toolkit.scratch import temporary_folder, create_scratch_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
DOCUMENTS_PER_FILE = 10_000


class Workspace:
    """Materializes tables to truncate lineage, so losing an executor recomputes at most one step."""

    def __init__(self, folder: str, most_files: int | None = None):
        self._paths = (f"{folder}/step-{step}" for step in count())
        self._most_files = most_files

    def store(self, df: DataFrame) -> DataFrame:
        if self._most_files:
            df = df.coalesce(self._most_files)
        return _write_and_reload(df, next(self._paths))


@contextmanager
def workspace(
    spark: SparkSession, most_files: int | None = None
) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit; see ``materialize_for_application``."""
    with temporary_folder(spark) as folder:
        yield Workspace(folder, most_files)


def target_file_count(docs: DataFrame) -> int:
    """Return a file count for tables derived from ``docs`` that limits small files but uses every core."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return num_cores * (docs.count() // (num_cores * DOCUMENTS_PER_FILE) + 1)


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the lifetime of the Spark application."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, freeing shuffle files without waiting for garbage collection."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("append").parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
