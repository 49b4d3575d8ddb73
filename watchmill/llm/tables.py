"""Shared helpers for reading, deduplicating, sampling and collecting corpus tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchmill.toolkit.ranking import first_per_key

TEXT_BYTES = "binary(coalesce(text, ''))"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null ids and keep the first row per id, ordered by ``content_col`` with nulls last.

    Only the ids are shuffled unless duplicates are found.
    """
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    nested_df = df.select(id_col, content_col, F.struct("*").alias("whole_row"))
    return first_per_key(nested_df, [id_col], f"{content_col} NULLS LAST").select(
        "whole_row.*"
    )


def sample_ids(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Return a deterministic sample of up to ``limit`` distinct ids, with a broadcast hint."""
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return F.broadcast(ids.orderBy(F.xxhash64(id_col), id_col).limit(limit))


def create_broadcast_table(
    spark: SparkSession, schema: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from a bounded list of rows, such as a solved plan."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [[row[i] for row in rows] for i in range(len(arrow_schema))]
    return F.broadcast(
        spark.createDataFrame(pa.table(columns, schema=arrow_schema), schema)
    )


def collect_as_numpy(df: DataFrame, sort_col: str) -> dict[str, np.ndarray]:
    """Collect a bounded DataFrame as NumPy arrays sorted by ``sort_col``, flattening array columns.

    Releases unused Arrow memory, as the pool would otherwise retain several times the result size
    for the rest of the application.
    """
    table = df.toArrow().sort_by(sort_col).combine_chunks()
    columns = {
        name: _to_flat_numpy(table[name].combine_chunks())
        for name in table.column_names
    }
    del table
    pa.default_memory_pool().release_unused()
    return columns


def _to_flat_numpy(column: pa.Array) -> np.ndarray:
    return (
        (column.flatten() if pa.types.is_list(column.type) else column)
        .to_numpy()
        .copy()
    )
