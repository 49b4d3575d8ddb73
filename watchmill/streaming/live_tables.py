"""Audience and campaign tables that are updated incrementally on each micro-batch.

Each ``update_`` function is a post-write step for ``MicroBatchLoader``. It recomputes the rows
affected by a batch from the stored facts for those days. Late, duplicate and out-of-order events
are therefore counted exactly once, and no watermark is needed.
"""

from pyspark.sql import DataFrame

from watchmill.functions.sql import exprs, literal
from watchmill.functions.times import date_key
from watchmill.operators import marts, sessions
from watchmill.operators.marts import ASSUMED_CPM_USD, with_day
from watchmill.operators.messages import filter_accepted
from watchmill.operators.star import (
    DIM_CAMPAIGN,
    DIM_CONTENT,
    DIM_DEVICE,
    FACT_AD,
    FACT_VIEW,
    resolve_surrogate_keys,
)
from watchmill.sources.store import Store
from watchmill.streaming.loader import MicroBatch, Step
from watchmill.toolkit.frames import create_single_row_df, with_global_aggregates
from watchmill.toolkit.ranking import skew_join_grouping_key
from watchmill.toolkit.scratch import cached

IS_STREAMED = "msg_no IS NOT NULL"
WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
ALLOWED_LATENESS_HOURS = 72

DAY_CLOSE_TIME = (
    f"CAST(full_date AS TIMESTAMP_NTZ) + INTERVAL {24 + ALLOWED_LATENESS_HOURS} HOURS"
)


def update_audience(batch: MicroBatch) -> None:
    """Upsert event and exact distinct viewer counts per device for the batch's sliding windows."""
    if not batch.view_days:
        return
    durations = f"'{WINDOW_MINUTES} minutes', '{SLIDE_MINUTES} minutes'"
    window_expr = f"window(event_timestamp, {durations}) AS span"
    affected_windows = (
        filter_accepted(FACT_VIEW, batch.messages).selectExpr(window_expr).distinct()
    )
    window_bounds = affected_windows.selectExpr(
        "explode(array(span.start, span.end)) AS moment"
    )
    views = (
        batch.store.table(FACT_VIEW.name)
        .read(days=_collect_date_keys(window_bounds, "moment"))
        .filter(IS_STREAMED)
    )
    counts = (
        views.selectExpr("device_key", "user_key", window_expr)
        .join(affected_windows, "span", "left_semi")
        .groupBy(*exprs("span.start AS window_start", "device_key"))
        .agg(
            *exprs("count(*) AS event_count", "count(DISTINCT user_key) AS user_count")
        )
    )
    batch.store.table("window_audience").upsert(
        resolve_surrogate_keys(counts, [DIM_DEVICE], batch.store.read)
    )


def read_audience(store: Store) -> DataFrame:
    return store.read("window_audience").selectExpr(
        "window_start",
        "device_name",
        f"window_start + INTERVAL {WINDOW_MINUTES} MINUTES AS window_end",
        "event_count",
        "user_count",
    )


def update_visits(batch: MicroBatch) -> None:
    """Recompute the stored visits that the batch's views extend or merge, and insert new visits."""
    if not batch.view_days:
        return
    table = batch.store.table("visit_titles")
    views = filter_accepted(FACT_VIEW, batch.messages)
    new_visits = sessions.events_to_visits(views)
    padded_spans = sessions.compute_daily_spans(new_visits, sessions.IDLE_MINUTES)
    adjacent_visits = sessions.filter_overlapping_visits(
        table.read(days=_collect_date_keys(padded_spans, "full_date")), padded_spans
    )
    with cached(
        sessions.compute_daily_spans(adjacent_visits.unionByName(new_visits))
    ) as spans:
        date_keys = _collect_date_keys(spans, "full_date")
        user_spans = spans.join(
            views.select("user_id", "user_key").distinct(), "user_id"
        )
        events = with_day(
            batch.store.table(FACT_VIEW.name).read(days=date_keys).filter(IS_STREAMED)
        )
        events = events.join(user_spans, ["user_key", "full_date"])
        events = events.filter("event_timestamp BETWEEN opens AND closes")
        single_event_visits = sessions.events_to_visits(
            resolve_surrogate_keys(events, [DIM_CONTENT], batch.store.read)
        )
        stale_visits = sessions.filter_overlapping_visits(
            table.read(days=date_keys), spans
        )
        # Cache both: each is read twice and comes from joins that grow with the batch size.
        with cached(single_event_visits), cached(stale_visits):
            table.upsert(
                sessions.join_visits(single_event_visits), replacing=stale_visits
            )


def read_visits(store: Store) -> DataFrame:
    return sessions.aggregate_visits(store.read("visit_titles"))


def update_day_watch_time(batch: MicroBatch) -> None:
    """Upsert watch time per day and genre, with separate totals for late-arriving events."""
    if not batch.view_days:
        return
    views = (
        batch.store.table(FACT_VIEW.name).read(days=batch.view_days).filter(IS_STREAMED)
    )
    views = with_day(
        resolve_surrogate_keys(views, [DIM_CONTENT], batch.store.read)
    ).selectExpr(
        "*",
        f"received_at >= {DAY_CLOSE_TIME} AS is_late",
        "coalesce(watch_seconds, 0) AS seconds",
    )
    totals = views.groupBy("full_date", "genre").agg(
        *exprs(
            "count_if(NOT is_late) AS view_count",
            "sum(IF(is_late, 0, seconds)) AS total_watch_seconds",
            "count_if(is_late) AS late_count",
            "sum(IF(is_late, seconds, 0)) AS late_watch_seconds",
        )
    )
    batch.store.table("day_watch_time").upsert(totals)


def update_arrival_clock(batch: MicroBatch) -> None:
    """Record the latest message arrival time, which determines when a day's totals are final."""
    table = batch.store.table("arrival_clock")
    latest_arrival = create_single_row_df(
        batch.store.spark, received_at=literal(batch.last_received_at)
    )
    table.replace(
        table.read()
        .unionByName(latest_arrival)
        .selectExpr("max(received_at) AS received_at")
    )


def read_day_watch_time(store: Store) -> DataFrame:
    """Return the daily totals. A day's on-time metrics are final once ``is_settled`` is true."""
    daily_totals = with_global_aggregates(
        store.read("day_watch_time"),
        store.read("arrival_clock"),
        clock="max(received_at)",
    )
    return daily_totals.selectExpr(
        "* EXCEPT (clock)", f"clock >= {DAY_CLOSE_TIME} AS is_settled"
    )


def update_ad_performance(batch: MicroBatch) -> None:
    """Recompute ad performance for the batch's days and campaigns, using the mart's stored CPM."""
    if not batch.ad_days:
        return
    table = batch.store.table("mart_ad_performance")
    stored_cpm = table.last_write().selectExpr("max(assumed_cpm_usd)").first()[0]
    ads = batch.store.table(FACT_AD.name).read(days=batch.ad_days)
    ads = ads.join(
        filter_accepted(FACT_AD, batch.messages), "campaign_key", "left_semi"
    )
    ads = with_day(resolve_surrogate_keys(ads, [DIM_CAMPAIGN], batch.store.read))
    table.upsert(
        marts.ad_performance(ads, ASSUMED_CPM_USD if stored_cpm is None else stored_cpm)
    )


def get_post_write_steps(store: Store) -> tuple[Step, ...]:
    """Return all post-write steps if live tables were ever written to ``store``, otherwise none."""
    return POST_WRITE_STEPS if store.table("arrival_clock").exists else ()


def _collect_date_keys(df: DataFrame, time_col: str) -> list[int]:
    return df.selectExpr(f"collect_set({date_key(time_col)})").first()[0]


POST_WRITE_STEPS = (
    update_audience,
    update_visits,
    update_day_watch_time,
    update_arrival_clock,
    update_ad_performance,
)
