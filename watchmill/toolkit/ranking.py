"""Ranking and running totals that avoid sending a large group or whole table through one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs
from watchmill.toolkit.frames import with_global_aggregates
from watchmill.toolkit.scratch import materialize

SortOrder = Sequence[Column | str]


def skew_join_grouping_key(join_key: str) -> list[str]:
    """Return grouping expressions for an aggregate that is joined to a large table on ``join_key``.

    Adaptive query execution splits a skewed join key only if both sides come directly from a
    shuffle. Adding the hash stops the join from reusing the aggregate's partitioning, which forces
    a separate shuffle.
    """
    return [f"xxhash64({join_key})", join_key]


def force_shuffle_key(string_key: str) -> list[str]:
    """Return a key for ``top_per_key`` that does not reuse an upstream join's partitioning.

    When a window can reuse that partitioning, Spark omits the map-side limit, even if it later
    splits the skewed join and has to shuffle the hot key's rows back into one partition.
    """
    return [f"binary({string_key})"]


def top_per_key(
    df: DataFrame, partition_by: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so a hot key sends only a few rows
    per task. If ``df`` was just joined on the key, use ``force_shuffle_key`` to keep this behavior.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit:d}"
    )


def first_per_key(
    df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Null keys count as one key."""
    return top_per_key(df, partition_by, order_by, 1, "place_in_key").drop(
        "place_in_key"
    )


def latest_days_per_key(daily_df: DataFrame, key_col: str, num_days: int) -> DataFrame:
    """Return each key's latest ``num_days`` rows by ``full_date``, numbered oldest first in ``day_no``."""
    return top_per_key(
        daily_df, [key_col], "full_date DESC", num_days, "age"
    ).selectExpr(
        key_col,
        "full_date",
        f"row_number() OVER (PARTITION BY {key_col} ORDER BY full_date) AS day_no",
        f"* EXCEPT ({key_col}, full_date, age)",
    )


def top_rows(
    df: DataFrame, order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the global top ``limit`` rows by ``order_by``, numbered from 1 in ``rank_col``."""
    top_n = df.orderBy(*order_by).limit(limit)
    return top_n.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def paginate(df: DataFrame, order_by: SortOrder, limit: int, offset: int) -> DataFrame:
    """Return one page of ``df``, with a 1-based ``list_position`` and ``total_matches``."""
    if limit < 1 or offset < 0:
        raise ValueError("limit must be at least 1 and offset at least 0")
    if offset:
        # Number rows by range bucket, or a large offset would send all preceding rows to one task.
        numbered = with_running_totals(
            materialize_range_buckets(df, order_by), order_by, {"place": "1"}
        )
        page = numbered.filter(F.col("place").between(offset + 1, offset + limit))
        page = page.drop("place_total")
    else:
        page = top_rows(df, order_by, limit, "place")
    result = page.selectExpr("bigint(place) AS list_position", "* EXCEPT (place)")
    return with_global_aggregates(result, df, total_matches="count(*)")


def assign_range_buckets(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition ``df`` into evenly sized buckets and add the bucket id as ``band``.

    The boundaries are sampled, so the result must be materialized or cached before it is reused.
    """
    return df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS band"
    )


def materialize_range_buckets(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return materialize(assign_range_buckets(df, order_by))


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a grand total ``<name>_total`` for each of ``measures``.

    ``df`` must have a bucket column ``band`` that is non-decreasing along ``order_by``. Buckets are
    summed in parallel, and only one row per bucket is combined to compute their starting offsets.
    """
    bucket_cols = [*within, "band"]
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    bucket_sums = df.groupBy(*bucket_cols).agg(
        *exprs(*(f"sum({measure}) AS {name}" for name, measure in measures.items()))
    )
    bucket_offsets = bucket_sums.selectExpr(
        *bucket_cols,
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY band) - {name} AS {name}_start"
            for name in measures
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS {name}_total"
            for name in measures
        ),
    )
    running_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.expr(f"sum({measure})").over(running_window) + F.col(f"{name}_start")
        for name, measure in measures.items()
    }
    offset_cols = [f"{name}_start" for name in measures]
    return (
        df.join(bucket_offsets, bucket_cols)
        .withColumns(running_totals)
        .drop("band", *offset_cols)
    )
