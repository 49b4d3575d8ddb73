from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from watchmill.jobs import daily
from watchmill.jobs.run_log import RunLog
from watchmill.sources.landing import Landing


class StubBatch:
    """Run the batch tasks with stub actions that count calls and fail a given number of times."""

    def __init__(self, store):
        self.log = RunLog(store, "tonight")
        self.calls = Counter()

    def run(self, **failures: int) -> None:
        tasks = daily.build_batch_tasks(
            Landing(self.log.store.spark, "unused"), self.log, "refresh"
        )
        stub_tasks = [
            replace(t, action=partial(self._work, t.name, failures)) for t in tasks
        ]
        daily.run_tasks(stub_tasks, self.log, retry_delay_seconds=0)

    def _work(self, task_name: str, failures: dict[str, int]) -> None:
        self.calls[task_name] += 1
        if self.calls[task_name] <= failures.get(task_name, 0):
            raise RuntimeError("it's broken " * 200)


def test_failed_data_tests_block_downstream_tasks_and_resume_skips_completed_tasks(
    store,
):
    batch = StubBatch(store)
    with pytest.raises(daily.RunFailedError, match="tests"):
        batch.run(load=1, tests=3)
    assert batch.calls == {"prepare": 1, "clean": 1, "load": 2, "marts": 1, "tests": 3}
    attempts = (
        store.read("run_log").filter("task_id = 'tests'").orderBy("log_id").collect()
    )
    full_message = "RuntimeError: " + "it's broken " * 200
    assert [(row.attempt, row.status, row.message) for row in attempts] == [
        (1, "retry", full_message),
        (2, "retry", full_message),
        (3, "failed", full_message),
    ]

    batch.calls.clear()
    batch.run()
    assert set(batch.calls) == {"tests", "churn", "anomalies", "forecast", "alerts"}


def test_forecast_failure_does_not_block_alerts(store):
    batch = StubBatch(store)
    with pytest.raises(daily.RunFailedError):
        batch.run(forecast=3)
    assert batch.calls["alerts"] == 1


def test_run_log_write_failure_does_not_fail_tasks(store):
    Path(store.root).write_text("a file where the store's folder should be")
    batch = StubBatch(store)
    batch.run()
    assert list(batch.calls.values()) == [1] * 9


def test_rejects_unknown_mode(spark, store):
    with pytest.raises(ValueError, match="mode"):
        daily.run_batch(Landing(spark, "unused"), store, "fast")
