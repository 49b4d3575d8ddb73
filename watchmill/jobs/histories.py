"""Merge batches into the subscription and alert history tables."""

from datetime import date

from pyspark.sql import DataFrame

from watchmill.functions.sql import literal
from watchmill.operators.histories import HistorySpec, merged
from watchmill.sources.store import Store


def merge_batch(
    store: Store, spec: HistorySpec, updates_df: DataFrame, batch_date: date
) -> None:
    """Upsert ``updates_df`` into a history table. Idempotent for a given ``batch_date``."""
    table = store.table(spec.table)
    table.upsert(merged(spec, table.read(), updates_df, batch_date))


def merge_by_month(store: Store, spec: HistorySpec, updates_df: DataFrame) -> DataFrame:
    """Merge one batch per calendar month, oldest first, and return the history table."""
    date_col = spec.dated_by
    for (month,) in sorted(
        updates_df.selectExpr(f"trunc(date({date_col}), 'month')").distinct().collect()
    ):
        month_filter = f"{date_col} >= {literal(month)} AND {date_col} < add_months({literal(month)}, 1)"
        merge_batch(store, spec, updates_df.filter(month_filter), month)
    return store.read(spec.table)
