import random
import time
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import column
from watchmill.toolkit import frames, ranking, scratch, session


def test_running_totals_across_buckets_match_global_cumulative_sum(frame, many_tasks):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice([None, 0, 0, 0, 5, 9]), row_id % 7) for row_id in range(500)
    ]
    order = [F.desc("score"), "id"]
    bucketed_df = ranking.materialize_range_buckets(
        frame("id INT, score INT, amount INT", rows), order
    )
    totals = ranking.with_running_totals(bucketed_df, order, {"so_far": "amount"})

    amounts = [
        row[2] for row in sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0)))
    ]
    assert bucketed_df.select("band").distinct().count() > 1
    assert column(totals, "so_far", *order) == list(accumulate(amounts))
    assert set(column(totals, "so_far_total")) == {sum(amounts)}


def test_first_per_key_groups_null_keys_together(frame):
    df = frame("k STRING, n INT", [(None, 2), (None, 1), ("a", 4), ("a", 3)])
    assert column(ranking.first_per_key(df, ["k"], "n"), "n") == [1, 3]


def test_paginate_numbers_rows_before_applying_offset(spark):
    page_df = ranking.paginate(spark.range(7), [F.desc("id")], limit=3, offset=5)
    assert sorted(map(tuple, page_df.collect())) == [(6, 1, 7), (7, 0, 7)]


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (1, -1)])
def test_paginate_rejects_invalid_limit_or_offset(spark, limit, offset):
    with pytest.raises(ValueError, match="limit"):
        ranking.paginate(spark.range(1), ["id"], limit, offset)


def test_filter_by_values_ignores_none_filters(frame):
    df = frame("a STRING, b STRING", [("x", None), ("y", "")])
    assert frames.filter_by_values(df, a=None, b=None).count() == 2
    assert column(frames.filter_by_values(df, a=None, b=""), "a") == ["y"]


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def slow_job():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1 / 0, slow_job)
    assert completed


def test_apply_defaults_preserves_user_config(spark, settings):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({config_key: "false"})
    session.apply_defaults(spark)
    assert spark.conf.get(config_key) == "false"
