from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import column, day
from watchmill.sources import catalog
from watchmill.sources.catalog import TableSpec
from watchmill.sources.store import Table

SCHEMA = "name STRING, full_date DATE, amount BIGINT"
SPEC = TableSpec(SCHEMA, key=("name", "full_date"), dated_by="full_date")


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "a table"), SPEC)


def test_catalog_tables_start_empty_with_key_and_date_columns(store):
    for name in catalog.LAYER_BY_TABLE:
        table = store.table(name)
        assert not table.exists
        assert {*table.spec.key, table.spec.dated_by} <= {*table.read().columns, None}
        assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(opened, frame):
    opened().replace(frame(SCHEMA, [("a", day(0), 1)]))
    failing_df = (
        opened()
        .read()
        .selectExpr("name", "full_date", "bigint(raise_error('no')) AS amount")
    )
    for write in (opened().replace, opened().append, opened().upsert):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)
    assert column(opened().read(), "amount") == [1]


def test_replace_supports_self_overwrite_and_empty_input(opened, frame):
    original_df = opened().replace(frame(SCHEMA, [("a", day(0), 1)]))
    doubled_df = opened().replace(
        original_df.selectExpr("name", "full_date", "amount * 2 AS amount")
    )
    opened().replace(doubled_df.filter("amount < 0"))
    assert (column(original_df, "amount"), column(doubled_df, "amount")) == ([1], [2])
    assert opened().exists and opened().read().isEmpty()


def test_insert_unseen_skips_existing_keys(opened, frame):
    opened().insert_unseen(frame(SCHEMA, [("a", day(0), 1)]))
    inserted_df = opened().insert_unseen(
        frame(SCHEMA, [("a", day(0), 9), ("b", day(0), 2)])
    )
    assert column(inserted_df, "name") == ["b"]
    assert column(opened().read(), "amount") == [1, 2]


def test_upsert_updates_inserts_and_deletes_persist_after_compaction(opened, frame):
    opened().replace(
        frame(SCHEMA, [(None, day(0), 1), ("b", day(40), 2), ("c", day(40), 3)])
    )
    opened().append(frame(SCHEMA, [("b", day(-10), 5)]))
    changes = frame(
        SCHEMA, [(None, day(0), 10), ("b", day(40), 20), ("d", day(41), 40)]
    )
    opened().upsert(changes, replacing=opened().read(since=day(40)))
    assert column(opened().read(), "amount") == [5, 10, 20, 40]
    assert column(opened().read(since=day(41)), "amount") == [40]

    opened().compact()
    assert column(opened().read(), "amount") == [5, 10, 20, 40]
    expired = opened().expired_paths()
    assert len(expired) == 3 and all(Path(path).exists() for path in expired)


@pytest.mark.parametrize("daily_folders, rewritten", [(False, [3, 20]), (True, [20])])
def test_upsert_rewrites_only_affected_partitions_and_reads_do_not_shuffle(
    spark, frame, tmp_path, daily_folders, rewritten
):
    table = Table(spark, str(tmp_path), replace(SPEC, daily_folders=daily_folders))
    initial_rows = [
        ("a", day(0), 1),
        ("b", day(40), 2),
        ("c", day(41), 3),
        ("d", None, 4),
    ]
    table.replace(frame(SCHEMA, initial_rows))
    table.upsert(frame(SCHEMA, [("b", day(40), 20)]))
    assert column(table.last_write(), "amount") == rewritten

    table.upsert(frame(SCHEMA, [("d", None, 40)]))
    table.upsert(frame(SCHEMA, []), replacing=table.read(days=[20250303]))
    assert column(table.read(), "amount") == [3, 20, 40]
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_date_filtered_read_prunes_month_partitions(opened, frame):
    opened().replace(frame(SCHEMA, [("a", day(0), 1), ("b", day(40), 2)]))
    for df in (opened().read(since=day(35)), opened().read(days=[20250412])):
        assert {Path(file).parent.name for file in df.inputFiles()} == {
            "month_key=202504"
        }


def test_upsert_requires_date_column_in_key(store):
    with pytest.raises(ValueError, match="updated"):
        store.table("fact_view").upsert(store.read("fact_view"))


def test_stale_writer_fails_on_commit_conflict(opened, frame):
    stale_writer, other_writer = opened(), opened()
    other_writer.insert_unseen(frame(SCHEMA, [("a", day(0), 1)]))
    with pytest.raises(FileExistsError):
        stale_writer.insert_unseen(frame(SCHEMA, [("a", day(0), 2)]))
    assert column(opened().read(), "amount") == [1]


def test_append_rejects_missing_columns(opened, frame):
    with pytest.raises(AnalysisException):
        opened().append(frame("name STRING", [("a",)]))


def test_pruning_old_version_files_preserves_latest_state(opened, frame, tmp_path):
    for amount in (1, 2):
        opened().replace(frame(SCHEMA, [("a", day(0), amount)]))
    min((tmp_path / "a table" / "_versions").glob("0*")).unlink()
    assert column(opened().read(), "amount") == [2]


def test_clustered_write_keeps_each_day_in_one_file(spark, frame, tmp_path):
    table = Table(
        spark, str(tmp_path), TableSpec(SCHEMA, dated_by="full_date", clustered=True)
    )
    table.append(
        frame(SCHEMA, [("a", day(n % 3), n) for n in range(90)]).repartition(9)
    )
    assert (
        table.read().selectExpr("full_date", "input_file_name()").distinct().count()
        == 3
    )
    assert set(column(table.read(days=[20250304]), "full_date")) == {day(1)}
    table.append(frame(SCHEMA, []))
    assert table.last_write().count() == 90
