"""Run the batch pipeline, from raw sources to alerts, as a task DAG with retries and logging."""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from watchmill.jobs import alerts, marts, models, silver, warehouse
from watchmill.jobs.run_log import RunLog
from watchmill.sources import catalog
from watchmill.sources.landing import Landing
from watchmill.sources.store import Store
from watchmill.toolkit.session import map_concurrently

MODES = ("full", "refresh")
MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 120

logger = logging.getLogger(__name__)


class RunFailedError(RuntimeError):
    """Raised when a task exhausts its retries, blocking its downstream tasks."""


@dataclass(frozen=True)
class Task:
    name: str
    action: Callable[[], object]
    needs: tuple[str, ...] = ()


def run_batch(
    landing: Landing,
    store: Store,
    mode: str = "refresh",
    run_id: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run the batch pipeline. Passing the ``run_id`` of a failed run resumes it.

    Mode ``refresh`` loads incrementally, keeping existing warehouse rows, including streamed ones.
    Mode ``full`` truncates the warehouse, model and alert tables first.
    """
    log = RunLog(store, run_id or f"{mode}-{uuid.uuid4().hex[:12]}")
    run_tasks(build_batch_tasks(landing, log, mode), log, retry_delay_seconds)


def build_batch_tasks(landing: Landing, log: RunLog, mode: str) -> list[Task]:
    """Build the nine batch tasks for ``run_tasks`` or an external scheduler."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    store = log.store
    return [
        Task("prepare", log.create),
        Task("clean", partial(silver.clean_sources, landing, store), ("prepare",)),
        Task(
            "load",
            partial(_reload if mode == "full" else warehouse.load, store),
            ("clean",),
        ),
        Task("marts", partial(marts.build_marts, store), ("load",)),
        Task("tests", partial(marts.enforce_gate, store), ("marts",)),
        Task("churn", partial(models.score_churn, store), ("tests",)),
        Task("anomalies", partial(models.detect_anomalies, store), ("tests",)),
        Task("forecast", partial(models.forecast_watch_time, store), ("tests",)),
        Task("alerts", partial(alerts.raise_alerts, store), ("churn", "anomalies")),
    ]


def run_tasks(tasks: Sequence[Task], log: RunLog, retry_delay_seconds: float) -> None:
    """Run tasks in dependency order, skipping those that already succeeded in this run."""
    completed, errors = log.finished_tasks(), {}
    pending = [task for task in tasks if task.name not in completed]
    while ready := [task for task in pending if completed.issuperset(task.needs)]:
        outcomes = map_concurrently(
            log.store.spark, partial(_run_with_retries, log, retry_delay_seconds), ready
        )
        for task, error in zip(ready, outcomes, strict=True):
            pending.remove(task)
            if error is None:
                completed.add(task.name)
            else:
                errors[task.name] = error
    if errors or pending:
        blocked = [task.name for task in pending]
        message = f"run {log.run_id}: {list(errors)} failed, {blocked} did not start"
        raise RunFailedError(message) from next(iter(errors.values()), None)


def _run_with_retries(
    log: RunLog, retry_delay_seconds: float, task: Task
) -> Exception | None:
    """Run a task up to ``MAX_ATTEMPTS`` times. Return None on success, or else the last error."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            task.action()
        except Exception as error:
            logger.warning("attempt %d of %s failed: %s", attempt, task.name, error)
            is_last_attempt = attempt == MAX_ATTEMPTS
            message = f"{type(error).__name__}: {error}"
            log.record(
                task.name, attempt, "failed" if is_last_attempt else "retry", message
            )
            if is_last_attempt:
                return error
            time.sleep(retry_delay_seconds)
        else:
            log.record(task.name, attempt, "success")
            break
    return None


def _reload(store: Store) -> None:
    alerts.clear_alerts(store)
    for name in (*catalog.WAREHOUSE, *catalog.MODELS):
        if (table := store.table(name)).exists:
            table.clear()
    warehouse.load(store)
