"""Queries for end-to-end batch runs, data quality checks and monitoring."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs import daily, marts, warehouse
from watchmill.jobs.health import check_health
from watchmill.jobs.run_log import RunLog
from watchmill.models.anomalies import DETECTORS
from watchmill.operators import health_checks
from watchmill.operators.health_checks import DEFAULT_LIMITS, Limits
from watchmill.operators.star import EVENT_FACTS, FACT_VIEW, FACTS, Fact
from watchmill.queries.defaults import NOW
from watchmill.reports import operations
from watchmill.sources import catalog
from watchmill.sources.landing import Landing
from watchmill.sources.store import Store
from watchmill.streaming.loader import MicroBatchLoader
from watchmill.toolkit.frames import row_counts, union_all


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full batch pipeline from raw sources and return row counts per output table.

    Retention alerts are excluded because their count depends on the fitted model.
    """
    store = Store.temporary(spark)
    daily.run_batch(Landing(spark, folder), store, "full", retry_delay_seconds=0)
    non_retention_alerts = store.read("alerts").filter(
        "alert_type != 'retention_campaign'"
    )
    layers = {
        "silver": store.row_counts(catalog.SILVER),
        "warehouse": store.row_counts(catalog.WAREHOUSE),
        "marts": store.row_counts(catalog.MARTS),
        "models": store.row_counts(
            ["churn_risk_scores", *DETECTORS, "watch_time_forecast"]
        ),
        "alerts": row_counts({"alerts": non_retention_alerts}),
    }
    return union_all(
        df.selectExpr(f"'{layer}' AS layer", "*") for layer, df in layers.items()
    )


def daily_run_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery by interrupting the daily refresh's first load attempt; return the run log."""
    store = Store.temporary(spark)
    run_log = RunLog(store, "recovery-drill", watched=("fact_view", "fact_ad"))

    def load_with_transient_failure() -> None:
        if not store.table(FACT_VIEW.name).exists:
            warehouse.load(store, [FACT_VIEW])
            raise InterruptedError("stopped by the recovery drill")
        warehouse.load(store)

    tasks = [
        (
            replace(task, action=load_with_transient_failure)
            if task.name == "load"
            else task
        )
        for task in daily.build_batch_tasks(Landing(spark, folder), run_log, "refresh")
    ]
    daily.run_tasks(tasks, run_log, retry_delay_seconds=0)
    return store.read("run_log").selectExpr(
        "task_id",
        "attempt",
        "status",
        "row_counts['fact_view'] AS fact_view_rows",
        "row_counts['fact_ad'] AS fact_ad_rows",
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 13 mart tests on batch and streamed data and report if models and alerts may run."""
    store = _load_files_and_messages(Landing(spark, folder), marts.MART_FACTS)
    marts.build_marts(store)
    return marts.check_marts(store)


def quality_gate_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart rows that fail the quality gate, for troubleshooting."""
    store = _load_files_and_messages(Landing(spark, folder), marts.MART_FACTS)
    marts.build_marts(store)
    marts.check_marts(store)
    return store.read("mart_violations").drop("tested_at")


def data_quality_report(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the 11 health checks on a warehouse loaded with batch and streamed events."""
    checks = _build_health_report(Landing(spark, folder), now, limits)
    return checks.select("check_name", "measured", "status", "overall_status")


def data_quality_summary(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count the health checks that pass, warn and fail."""
    return health_checks.summarize_report(
        _build_health_report(Landing(spark, folder), now, limits)
    )


def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return warehouse and dead-letter table row counts after batch and stream ingestion."""
    store = _load_files_and_messages(Landing(spark, folder), FACTS)
    return store.row_counts([*catalog.WAREHOUSE, "dead_letters"])


def recent_runs(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return the ten latest task attempts and the number of failed tasks in the last day."""
    return operations.recent_runs(Landing(spark, folder).run_log(), now)


def _load_files_and_messages(landing: Landing, facts: tuple[Fact, ...]) -> Store:
    """Load a temporary warehouse with ``facts`` from files and all messages as one micro-batch."""
    store = Store.temporary(landing.spark)
    warehouse.load_landed(landing, store, facts)
    MicroBatchLoader(store).load(landing.messages())
    return store


def _build_health_report(landing: Landing, now: datetime, limits: Limits) -> DataFrame:
    store = _load_files_and_messages(landing, EVENT_FACTS)
    return check_health(
        store, landing.run_log() if landing.has_run_log() else None, now, limits
    )
