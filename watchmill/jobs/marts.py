"""Build the KPI marts from the warehouse and run their data quality tests."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from watchmill.functions.sql import literal
from watchmill.operators import mart_tests, marts
from watchmill.operators.marts import ASSUMED_CPM_USD
from watchmill.operators.star import (
    DIM_CAMPAIGN,
    DIM_CONTENT,
    DIM_DEVICE,
    DIM_USER,
    FACT_AD,
    FACT_SUBSCRIPTION,
    FACT_VIEW,
    resolve_surrogate_keys,
    with_shuffle_join_hint,
)
from watchmill.plans.stored import read_fact
from watchmill.sources import catalog
from watchmill.sources.store import Store
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.ranking import first_per_key
from watchmill.toolkit.session import map_concurrently

MART_FACTS = (FACT_VIEW, FACT_AD, FACT_SUBSCRIPTION)
LOOKBACK_DAYS = 3

# Each mart's control total column, summed for reconciliation against the fact tables.
CONTROL_COLUMNS = {
    "mart_watch_time": "view_count",
    "mart_completion_rate": "sample_size",
    "mart_retention": "active_users",
    "mart_subscriber_growth": "new_subscriptions",
    "mart_ad_performance": "ad_opportunities",
    "mart_content_performance": "total_views",
    "mart_engagement_daily": "session_count",
}


class QualityGateError(RuntimeError):
    """Raised when a data quality test fails. Models and alerts must not use the marts."""


def register_staging_views(store: Store) -> None:
    """Register each warehouse table unchanged as a SQL temp view, e.g. ``stg_fact_view``."""
    for name in catalog.WAREHOUSE:
        store.read(name).createOrReplaceTempView(f"stg_{name}")


def build_marts(
    store: Store,
    names: Collection[str] = catalog.MARTS,
    cpm_usd: Decimal = ASSUMED_CPM_USD,
) -> None:
    """Rebuild the named marts. Retention reads the daily engagement mart, so it runs after it."""
    builders = _get_mart_builders(store, cpm_usd)

    def build_sequentially(mart_names: Sequence[str]) -> None:
        for name in mart_names:
            store.replace(name, builders[name]())

    sequential_marts = [
        name for name in ("mart_engagement_daily", "mart_retention") if name in names
    ]
    map_concurrently(
        store.spark,
        build_sequentially,
        [sequential_marts, *([name] for name in names if name not in sequential_marts)],
    )
    register_staging_views(store)


def lookback_start(last_run: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the earliest date that late-arriving events may have affected since ``last_run``."""
    return last_run - timedelta(days=lookback_days)


def refresh_watch_time(
    store: Store, since: date, views_df: DataFrame | None = None
) -> None:
    """Recompute the watch-time mart from ``since`` onward, leaving earlier dates unchanged.

    ``views_df`` defaults to the stored view facts for that date range.
    """
    if views_df is None:
        views_df = read_fact(store, FACT_VIEW, DIM_CONTENT, DIM_DEVICE, since=since)
    table = store.table("mart_watch_time")
    lookback_filter = f"full_date >= {literal(since)}"
    history_df = table.read().filter(f"NOT {lookback_filter}")
    latest_history_df = first_per_key(
        history_df, ["genre", "device_name"], "full_date DESC"
    )
    recomputed_df = marts.watch_time(
        views_df.filter(lookback_filter), earlier=latest_history_df
    ).filter(lookback_filter)
    table.upsert(recomputed_df, replacing=table.read(since))


def describe(store: Store) -> DataFrame:
    """Return each mart's row count, date range and control total for fact reconciliation."""
    return union_all(_summarise_mart(name, store.read(name)) for name in catalog.MARTS)


def check_marts(store: Store) -> DataFrame:
    """Run every mart test, write failing rows to ``mart_violations`` and return the results."""
    violations_df = mart_tests.violations(
        {name: store.read(name) for name in catalog.MARTS}
    )
    return mart_tests.summarize_violations(
        store.replace("mart_violations", violations_df)
    )


def enforce_gate(store: Store) -> None:
    """Run every mart test, and raise ``QualityGateError`` if any fails."""
    failed_tests = (
        check_marts(store).filter("NOT passed").take(len(mart_tests.ASSERTIONS))
    )
    if failed_tests:
        messages = (
            f"{test.test_type} {test.target}: {test.violations} rows"
            for test in failed_tests
        )
        raise QualityGateError("; ".join(messages))


def _summarise_mart(name: str, mart_df: DataFrame) -> DataFrame:
    date_expr = "full_date" if "full_date" in mart_df.columns else "date(NULL)"
    return mart_df.selectExpr(
        f"{literal(name)} AS mart_name",
        "count(*) AS row_count",
        f"coalesce(sum({CONTROL_COLUMNS[name]}), 0) AS control_total",
        f"min({date_expr}) AS first_date",
        f"max({date_expr}) AS last_date",
    )


def _get_mart_builders(
    store: Store, cpm_usd: Decimal
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function per mart, each joining only the dimensions it needs."""
    views_df = read_fact(store, FACT_VIEW, DIM_CONTENT)
    return {
        "mart_watch_time": lambda: marts.watch_time(
            resolve_surrogate_keys(views_df, [DIM_DEVICE], store.read)
        ),
        "mart_completion_rate": lambda: marts.completion_rate(views_df),
        "mart_retention": lambda: marts.retention(store.read("mart_engagement_daily")),
        "mart_subscriber_growth": lambda: marts.subscriber_growth(
            store.read("fact_subscription")
        ),
        "mart_ad_performance": lambda: marts.ad_performance(
            read_fact(store, FACT_AD, DIM_CAMPAIGN), cpm_usd
        ),
        "mart_content_performance": lambda: resolve_surrogate_keys(
            marts.content_performance(
                read_fact(store, FACT_VIEW), "user_key", "content_key"
            ),
            [DIM_CONTENT],
            with_shuffle_join_hint(store.read, DIM_CONTENT),
        ),
        "mart_engagement_daily": lambda: resolve_surrogate_keys(
            marts.engagement_daily(views_df, viewer="user_key"),
            [DIM_USER],
            with_shuffle_join_hint(store.read, DIM_USER),
        ),
    }
