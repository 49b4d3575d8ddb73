"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even when a later operator could reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a partition's size in bytes understates its skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting events when every dimension partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM's own case mapping is enough here, and ICU takes seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A daily run or a micro-batch compiles more distinct stages than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session; the master and cluster sizes come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("watchmill")
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply each of ``RUNTIME_DEFAULTS`` that is not already set on the session."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Results are returned in the order of ``jobs``. A failure is raised only after all jobs have
    finished, so a retry never overlaps a write from the previous attempt.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each of ``items`` using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
