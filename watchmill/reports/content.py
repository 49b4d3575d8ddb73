"""Content performance reports for editorial teams and recommendation systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs
from watchmill.operators.marts import daily_title_views, title_totals
from watchmill.toolkit.ranking import (
    latest_days_per_key,
    with_running_totals,
    skew_join_grouping_key,
    materialize_range_buckets,
    top_per_key,
    top_rows,
)

TOP_TITLES = 20
TREND_DAYS = 30
NEW_RELEASE_DAYS = 30

LISTED_COLUMNS = (
    "genre",
    "language",
    "total_views",
    "total_watch_seconds",
    "unique_viewers",
    "completions",
)


def build_scorecard(views: DataFrame, viewer: str = "user_id") -> DataFrame:
    """Return each watched title's watch time rank and completion rate. Ties share a rank."""
    return rank_titles(title_totals(views, viewer), "completion_rate")


def rank_titles(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank the titles in ``totals`` by watch time, appending ``extra_cols`` to the output."""
    base_cols = ("content_id", "total_views", "total_watch_seconds")
    titles = totals.selectExpr(
        *base_cols, *extra_cols, "coalesce(total_watch_seconds, 0) AS watched"
    )
    order = [F.desc("watched"), "content_id"]
    bucketed = materialize_range_buckets(titles, order)
    ranks = (
        with_running_totals(bucketed, order, {"place": "1"})
        .groupBy(*exprs(*skew_join_grouping_key("watched")))
        .agg(
            *exprs(
                "min(place) AS rank_by_watch_time", "max(place_total) AS total_titles"
            )
        )
    )
    ranked = bucketed.join(ranks, "watched")
    return ranked.select(*base_cols, "rank_by_watch_time", "total_titles", *extra_cols)


def compute_daily_trend(views: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return daily views and watch time for each title's latest ``days`` days with views."""
    return latest_days_per_key(daily_title_views(views), "content_id", days)


def get_top_titles(content_mart: DataFrame, limit: int = TOP_TITLES) -> DataFrame:
    """Return the top titles by watch time, per genre and overall, labeled by ``list_scope``."""
    by_genre = top_per_key(
        content_mart,
        ["genre"],
        "total_watch_seconds DESC, content_id",
        limit,
        "list_position",
    )
    # The overall top N is a subset of the per-genre top N.
    order = [F.desc("total_watch_seconds"), "content_id"]
    overall = top_rows(by_genre, order, limit, "list_position")
    columns = ("content_id", "list_position", *LISTED_COLUMNS)
    return overall.selectExpr("'all' AS list_scope", *columns).unionByName(
        by_genre.selectExpr("'genre' AS list_scope", *columns)
    )


def recommendation_signals(
    views: DataFrame,
    completion_mart: DataFrame,
    surges: DataFrame,
    viewer: str = "user_id",
) -> DataFrame:
    """Compute popularity, title and genre completion rates, and surges per watched title."""
    weighted_avg = "sum(avg_completion_rate * sample_size) / sum(sample_size)"
    genre_rates = completion_mart.groupBy(*exprs(*skew_join_grouping_key("genre"))).agg(
        *exprs(f"{weighted_avg} AS genre_completion_rate")
    )
    surge_stats = surges.groupBy("content_id").agg(
        *exprs("count(*) AS surge_days", "max(detected_date) AS last_surge_date")
    )
    return (
        title_totals(views, viewer)
        .join(surge_stats, "content_id", "left")
        .join(genre_rates, "genre", "left")
        .selectExpr(
            "content_id",
            *LISTED_COLUMNS,
            "completions / total_views AS completion_share",
            "completion_rate",
            "genre_completion_rate",
            "coalesce(surge_days, 0) AS surge_days",
            "last_surge_date",
        )
    )


def exposure_share(
    views: DataFrame, new_release_days: int = NEW_RELEASE_DAYS
) -> DataFrame:
    """Compute monthly view share and top-title share by genre, language and release age."""
    is_new = f"datediff(full_date, release_date) <= {new_release_days:d}"
    monthly_title_views = views.groupBy(
        *exprs("trunc(full_date, 'month') AS month_start"),
        "content_id",
        "genre",
        "language",
    ).agg(
        *exprs(
            "count(*) AS all_views",
            f"count_if({is_new}) AS new_views",
            f"count_if(NOT {is_new}) AS catalogue_views",
        )
    )
    facets = """stack(5,
        'genre', genre, all_views,
        'language', language, all_views,
        'release', 'new', new_views,
        'release', 'catalogue', catalogue_views,
        'release', 'unknown', all_views - new_views - catalogue_views
    ) AS (facet, facet_value, title_views)"""
    return (
        monthly_title_views.selectExpr("month_start", facets)
        .filter("title_views > 0")
        .groupBy("month_start", "facet", "facet_value")
        .agg(
            *exprs(
                "sum(title_views) AS view_count",
                "count(*) AS title_count",
                "max(title_views) AS top_views",
            )
        )
        .selectExpr(
            "* EXCEPT (top_views)",
            "view_count / sum(view_count) OVER (PARTITION BY month_start, facet) AS view_share",
            "top_views / view_count AS top_title_share",
        )
    )
