"""Persistent log of task attempts."""

import logging
import threading
import time
from collections.abc import Sequence

from watchmill.functions.sql import literal
from watchmill.functions.times import utc_now
from watchmill.sources.store import Store
from watchmill.toolkit.frames import (
    filter_by_values,
    create_single_row_df,
    with_global_aggregates,
)

SCHEDULE = "daily_batch"

logger = logging.getLogger(__name__)


class RunLog:
    """Records each task attempt in a run, along with row counts for the ``watched`` tables."""

    def __init__(self, store: Store, run_id: str, watched: Sequence[str] = ()):
        self.store = store
        self.run_id = run_id
        self._watched = watched
        self._writing = threading.Lock()

    def create(self) -> None:
        table = self.store.table("run_log")
        if not table.exists:
            table.clear()

    def finished_tasks(self) -> set[str]:
        """Return the IDs of tasks that succeeded in this run, including before a restart."""
        succeeded_df = filter_by_values(
            self.store.read("run_log"), run_id=self.run_id, status="success"
        )
        return {task_id for (task_id,) in succeeded_df.select("task_id").collect()}

    def record(
        self, task_id: str, attempt: int, status: str, message: str = ""
    ) -> None:
        """Log a task attempt. Errors writing to the run log never fail the task."""
        try:
            with self._writing:
                self._append(task_id, attempt, status, message)
        except Exception:
            logger.exception(
                "could not log attempt %d of %s as %s", attempt, task_id, status
            )

    def _append(self, task_id: str, attempt: int, status: str, message: str) -> None:
        entry_df = create_single_row_df(
            self.store.spark,
            log_id=f"{time.time_ns() // 1000}L",
            dag_id=literal(SCHEDULE),
            task_id=literal(task_id),
            run_id=literal(self.run_id),
            status=literal(status),
            message=literal(message),
            logged_at=literal(utc_now()),
            attempt=f"{attempt:d}",
        )
        if self._watched:
            row_counts_expr = (
                "map_from_entries(collect_list(struct(table_name, row_count)))"
            )
            entry_df = with_global_aggregates(
                entry_df,
                self.store.row_counts(self._watched),
                row_counts=row_counts_expr,
            )
        else:
            entry_df = entry_df.selectExpr(
                "*", "CAST(NULL AS MAP<STRING, BIGINT>) AS row_counts"
            )
        self.store.table("run_log").append(entry_df)
