"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from watchmill.queries import alerts, cleaning, marts, reports
from watchmill.sources.schemas import VIEWS


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def lopsided(spark, landing_of) -> str:
    """Write skewed sources where one user, title and event ID each cover a third of the rows."""
    ids = [(f"id{n}",) for n in range(2000)]
    tickets = [
        (f"k{n}", f"id{n % 3 and n}", "", "2025-03-01 10:00:00") for n in range(2000)
    ]
    folder = landing_of(users=ids, content=ids, support=tickets).folder

    def skewed_key_expr(cardinality: int, salt: int) -> str:
        hash_expr = f"hash(id, {salt})"
        return f"concat('id', IF(pmod({hash_expr}, 3) = 0, 0, pmod({hash_expr}, {cardinality})))"

    views = spark.range(30_000, numPartitions=4).selectExpr(
        "id",
        "DATE'2025-03-01'",
        skewed_key_expr(10**9, 1),
        skewed_key_expr(2000, 2),
        skewed_key_expr(2000, 3),
        "'play'",
        "string(id % 9999)",
        "string(TIMESTAMP_NTZ'2025-03-01' + make_dt_interval(0, 0, pmod(hash(id, 4), 100000)))",
    )
    raw_views = views.toDF("line_no", "landed_on", *VIEWS.columns)
    raw_views.write.mode("overwrite").parquet(f"{folder}/views_raw.parquet")
    return folder


@pytest.fixture
def as_if_large(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.mark.parametrize(
    ("query", "hot_joins"),
    [
        (cleaning.clean_views, 2),
        (marts.mart_watch_time, 2),
        (cleaning.raw_quality_report, 3),
    ],
)
def test_joins_on_hot_keys_split_skewed_partitions(
    spark, lopsided, as_if_large, query, hot_joins
):
    plan = final_plan(query(spark, lopsided))
    assert plan.count("skew=true") == hot_joins
    assert "Broadcast" not in plan


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, lopsided):
    plan = final_plan(marts.mart_retention(spark, lopsided))
    assert re.search(r"WindowGroupLimit \[event_id#\d+\].*Partial", plan)
    assert not re.search("watch_seconds|event_type|duration|device", plan)


def test_recent_tickets_applies_per_user_limit_before_shuffle(
    spark, lopsided, as_if_large
):
    plan = final_plan(reports.recent_tickets(spark, lopsided))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "query", [marts.mart_completion_rate, alerts.related_alerts, reports.dashboard_kpis]
)
def test_plan_avoids_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, sample, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", final_plan(query(spark, sample))
    )
