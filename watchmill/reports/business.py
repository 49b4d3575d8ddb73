"""Executive reports: campaign performance, headline metrics, chart data and risk."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.measures import (
    ad_revenue,
    ad_yield,
    completion_ratio,
    total_seconds,
    total_seconds_or_zero,
)
from watchmill.functions.sql import exprs
from watchmill.models.churn_features import IS_CHURNED
from watchmill.operators.alerts import SEVERITIES
from watchmill.operators.marts import daily_watch_time
from watchmill.toolkit.frames import row_counts, union_all, with_global_aggregates
from watchmill.toolkit.ranking import (
    with_running_totals,
    materialize_range_buckets,
    top_rows,
)

CHART_DAYS = 30
CHART_GENRES = 8
TOP_RISK_USERS = 5


def campaign_summary(ad_mart: DataFrame) -> DataFrame:
    """Return all-time metrics per campaign, ranked by impressions.

    Rates and revenue are computed from the summed counts, because summing daily revenue rounded
    to cents would accumulate rounding error. Revenue uses the CPM stored in the mart.
    """
    count_cols = ("ad_opportunities", "impressions", "clicks")
    campaigns = ad_mart.groupBy("campaign_id").agg(
        *exprs(
            *(f"sum({name}) AS {name}" for name in count_cols),
            "max(assumed_cpm_usd) AS price",
        )
    )
    order = [F.desc("impressions"), "campaign_id"]
    ranked = with_running_totals(
        materialize_range_buckets(campaigns, order), order, {"list_position": "1"}
    )
    return ranked.selectExpr(
        "campaign_id", "list_position", *count_cols, *ad_yield("price")
    )


def aggregate_daily_user_views(views: DataFrame) -> DataFrame:
    """Aggregate views per user and day as input for the headline metrics."""
    return views.groupBy("user_id", "full_date").agg(
        *exprs(
            "count(*) AS view_count",
            "sum(watch_seconds) AS watch_seconds",
            f"avg({completion_ratio()}) AS avg_completion_rate",
            f"count({completion_ratio()}) AS sample_size",
        )
    )


def compute_headline_metrics(
    views: DataFrame,
    marts: Mapping[str, DataFrame],
    subscriptions: DataFrame,
    alerts: DataFrame,
    viewer: str = "user_id",
) -> DataFrame:
    """Return one row of metrics for viewing, subscriptions, ads and open alerts.

    Watch hours, view counts and active users come from ``views``, where each row represents
    ``view_count`` events. Rates and revenue come from the completion, retention and ad ``marts``.
    """
    hours_expr = f"{total_seconds_or_zero('watch_seconds')} / 3600"
    metrics = views.selectExpr(
        f"CAST({hours_expr} AS DECIMAL(20,1)) AS total_watch_hours",
        "coalesce(sum(view_count), 0) AS total_views",
        f"count(DISTINCT {viewer}) AS active_users",
    )
    metrics = with_global_aggregates(
        metrics,
        marts["mart_completion_rate"],
        completion_rate="sum(avg_completion_rate * sample_size) / sum(sample_size)",
    )
    metrics = with_global_aggregates(
        metrics,
        marts["mart_retention"],
        retention_day_over_day="avg(day_over_day_retention_rate)",
    )
    metrics = with_global_aggregates(
        metrics,
        subscriptions,
        subscribers_total="count(*)",
        subscribers_active="count_if(status = 'active')",
        subscribers_lost=f"count_if({IS_CHURNED})",
    )
    impressions_expr = "coalesce(sum(impressions), 0)"
    metrics = with_global_aggregates(
        metrics,
        marts["mart_ad_performance"],
        ad_fill_rate=f"{impressions_expr} / sum(ad_opportunities)",
        ctr=f"try_divide(coalesce(sum(clicks), 0), {impressions_expr})",
        estimated_revenue_usd=ad_revenue(
            impressions_expr, "coalesce(max(assumed_cpm_usd), 0)"
        ),
    )
    severity_counts = {
        f"open_{level}": f"count_if(severity = '{level}')" for level in SEVERITIES
    }
    return with_global_aggregates(
        metrics, alerts.filter("status = 'open'"), **severity_counts
    )


def build_chart_data(watch_time_mart: DataFrame, growth_mart: DataFrame) -> DataFrame:
    """Build chart series for recent watch time, recent subscriber growth and top genres."""
    genres = watch_time_mart.groupBy(*exprs("genre AS label")).agg(
        *exprs(f"{total_seconds('total_watch_seconds')} AS watch_seconds")
    )
    growth = growth_mart.select(
        "full_date", "new_subscriptions", "cumulative_subscriptions"
    )
    series = {
        "watch_time_trend": _get_recent_chart_points(daily_watch_time(watch_time_mart)),
        "subscriber_growth": _get_recent_chart_points(growth),
        "watch_time_by_genre": top_rows(
            genres, [F.desc("watch_seconds"), "label"], CHART_GENRES, "point_no"
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS series", "point_no", "label", "* EXCEPT (point_no, label)"
        )
        for name, df in series.items()
    )


def risk_summary(
    scores: DataFrame, alerts: DataFrame, anomalies: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize users per churn tier, open alerts, anomalies per detector and highest-risk users.

    The most severe open alert determines the overall risk level.
    """
    open_alerts = alerts.filter("status = 'open'")
    top_risk_users = scores.orderBy(F.desc("churn_probability"), "user_id").limit(
        TOP_RISK_USERS
    )
    sections = {
        "churn_tier": scores.groupBy("risk_tier").count(),
        "open_alerts": open_alerts.groupBy(
            F.expr("concat(alert_type, '/', severity)")
        ).count(),
        "anomalies": row_counts(anomalies),
        "top_user": top_risk_users.select("user_id", "churn_probability"),
    }
    summary = union_all(
        df.toDF("item", "amount").selectExpr(
            f"'{name}' AS section", "item", "double(amount)"
        )
        for name, df in sections.items()
    )
    risk_level_expr = """
        CASE WHEN bool_or(severity = 'critical') THEN 'high'
             WHEN bool_or(severity = 'warning') THEN 'medium' ELSE 'low' END
    """
    return with_global_aggregates(
        summary, open_alerts, overall_risk_level=risk_level_expr
    )


def _get_recent_chart_points(daily_metrics: DataFrame) -> DataFrame:
    recent = daily_metrics.orderBy(F.desc("full_date")).limit(CHART_DAYS)
    return recent.selectExpr(
        "row_number() OVER (ORDER BY full_date) AS point_no",
        "string(full_date) AS label",
        "* EXCEPT (full_date)",
    )
