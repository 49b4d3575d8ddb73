"""Approximate distinct user counts using HyperLogLog sketches, mergeable unlike exact counts."""

from pyspark.sql import DataFrame

from watchmill.functions.sql import exprs

# 2^14 registers: at most 8 KB per sketch, and a standard error of about 0.8%.
SKETCH_BITS = 14
PERIOD_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def active_users(views: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and rolling 30-day active users for each day with views."""
    estimates = [
        f"""hll_sketch_estimate(hll_union_agg(users) OVER (
            ORDER BY full_date RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)) AS {period}"""
        for period, days in PERIOD_DAYS.items()
    ]
    return _build_user_sketches(views, "full_date").selectExpr(
        "full_date", "view_count", *estimates
    )


def estimate_content_viewers(views: DataFrame) -> DataFrame:
    """Estimate unique viewers per title, per genre and overall, with the level in ``grain``.

    Sketches are built once per title, then merged for the coarser grains.
    """
    grain = "CASE grouping_id() WHEN 0 THEN 'title' WHEN 1 THEN 'genre' ELSE 'all' END"
    return (
        _build_user_sketches(views, "genre", "content_id")
        .rollup("genre", "content_id")
        .agg(
            *exprs(
                f"{grain} AS grain",
                "sum(view_count) AS view_count",
                "hll_sketch_estimate(hll_union_agg(users)) AS unique_viewers",
            )
        )
        .selectExpr(
            "grain",
            "coalesce(content_id, genre, 'all') AS member",
            "view_count",
            "unique_viewers",
        )
    )


def _build_user_sketches(views: DataFrame, *group_columns: str) -> DataFrame:
    return views.groupBy(*group_columns).agg(
        *exprs(
            "count(*) AS view_count", f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS users"
        )
    )
