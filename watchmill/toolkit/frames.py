"""Helpers for creating, combining and filtering DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from watchmill.functions.sql import literal, alias_exprs


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_global_aggregates(
    df: DataFrame, source_df: DataFrame, **aggregates: str
) -> DataFrame:
    """Add aggregates over all of ``source_df`` to every row, using a single scalar subquery."""
    subquery = source_df.selectExpr(
        f"struct({', '.join(alias_exprs(aggregates))})"
    ).scalar()
    return df.withColumn("overall", subquery).selectExpr(
        "* EXCEPT (overall)", "overall.*"
    )


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Return rows whose columns equal the values in ``filters``. None matches every row."""
    predicates = [
        f"{name} = {literal(value)}"
        for name, value in filters.items()
        if value is not None
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, so that expensive columns are computed only once.

    Spark pushes a filter below the projection that computes its columns unless the filter is
    nondeterministic, which ``spark_partition_id()`` makes it.
    """
    return df.filter(f"({condition}) OR spark_partition_id() < 0")


def create_small_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can eliminate from joins."""
    return (
        create_single_row_df(spark, typed=f"CAST(NULL AS STRUCT<{schema}>)")
        .selectExpr("typed.*")
        .limit(0)
    )


def create_single_row_df(spark: SparkSession, **expressions: str) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr(*alias_exprs(expressions))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its ``table_name`` and ``row_count``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
