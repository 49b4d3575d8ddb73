"""Test helpers for building input data, running SQL in DuckDB, and comparing rows."""

import json
import math
from datetime import date, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchmill.queries.statements import build_statement
from watchmill.sources import schemas

START = datetime(2025, 3, 3)
OTHER_TABLES = {
    "stream_messages": schemas.MESSAGE_SCHEMA,
    "stored_alerts": schemas.ALERT_SCHEMA,
    "ack_requests": schemas.ACK_REQUEST_SCHEMA,
    "notification_log": schemas.NOTIFICATION_LOG_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START``, which is a Monday."""
    return START.date() + timedelta(days=offset)


def minute(offset: float) -> datetime:
    return START + timedelta(minutes=offset)


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows``, padding missing trailing columns with nulls."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(fields.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, fields)


def write_landing(landing_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every landing table as Parquet, leaving those not in ``tables`` empty.

    Source rows get sequential line numbers and a landing date of day 0, unless they already
    start with a line number and date.
    """
    for source in schemas.SOURCES:
        rows = [
            row if isinstance(row[0], int) else (line_no, day(0), *row)
            for line_no, row in enumerate(tables.get(source.name, []), 1)
        ]
        table = arrow_table(source.landed_schema, rows[::-1])
        pq.write_table(table, landing_dir / f"{source.raw_name}.parquet")
    for name, schema in OTHER_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), landing_dir / f"{name}.parquet"
        )
    return str(landing_dir)


def message(msg_no: int, topic: str = "views", at: datetime = START, **fields) -> tuple:
    """Build a valid stream message for user u1 and title t1; ``fields`` overrides the payload."""
    topic_fields = {
        "ad_event_id": f"a{msg_no}",
        "campaign_id": "c1",
        "impression": 1,
        "click": 0,
    }
    if topic == "views":
        topic_fields = {
            "event_id": f"v{msg_no}",
            "event_type": "play",
            "watch_seconds": 60,
        }
    payload = {
        "user_id": "u1",
        "content_id": "t1",
        "timestamp": f"{at.isoformat()}Z",
    } | topic_fields
    return msg_no, topic, None, json.dumps(payload | fields), at


def query_expected_rows(data_dir: str, statement_name: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return query_duckdb(data_dir, build_statement(statement_name))


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by a unique key. Only composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def column(df: DataFrame, col_name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (default: the column itself)."""
    return [row[col_name] for row in df.orderBy(*order_by or [col_name]).collect()]


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = conn.execute(sql)
        col_names = [description[0] for description in result.description]
        return [dict(zip(col_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        assert all(
            _close(row[name], expected_row[name]) for name in row
        ), f"{row}, expected {expected_row}"


def _row_sort_key(row: dict) -> list[str]:
    return [str(value) for value in row.values() if not isinstance(value, float)]


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)
