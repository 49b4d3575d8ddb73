"""Facts and reports read from a store maintained by the daily batch and streaming jobs."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from watchmill.functions.times import utc_now
from watchmill.models import forecasting
from watchmill.models.anomalies import DETECTORS, union_anomalies
from watchmill.models.churn import RISK_TIERS
from watchmill.operators import health_checks
from watchmill.operators.alerts import (
    RULES,
    SEVERITIES,
    STATUSES,
    pending_notifications,
)
from watchmill.operators.health_checks import DEFAULT_LIMITS, Limits
from watchmill.operators.marts import (
    daily_watch_time,
    lifetime_engagement,
    title_totals,
    with_day,
)
from watchmill.operators.star import (
    DIM_CONTENT,
    DIM_USER,
    EVENT_FACTS,
    FACT_SUBSCRIPTION,
    FACT_SUPPORT,
    FACT_VIEW,
    Dimension,
    Fact,
    resolve_surrogate_keys,
)
from watchmill.reports import audience, business, content, operations, subscribers
from watchmill.sources import catalog
from watchmill.sources.store import Store
from watchmill.toolkit.frames import filter_by_values

# Lookback windows that live reports try for the latest events before falling back to a full scan.
LOOKBACK_WINDOWS = (timedelta(days=1), timedelta(days=31))


def read_fact(
    store: Store, fact: Fact, *dimensions: Dimension, since: date | None = None
) -> DataFrame:
    """Read a fact table and resolve its keys to ``dimensions``; event facts also get a date."""
    df = resolve_surrogate_keys(store.read(fact.name, since), dimensions, store.read)
    return with_day(df) if fact in EVENT_FACTS else df


def read_run_log(store: Store) -> DataFrame | None:
    """Return the run log, or None if the table does not exist yet."""
    log = store.table("run_log")
    return log.read() if log.exists else None


class Reports:
    """One method per report. An omitted filter selects all users, titles or alerts.

    An unknown tier, status, type or severity raises ``ValueError``, since an empty result could be
    mistaken for an absence of problems. A window or limit below 1 or a negative offset also raises.
    """

    def __init__(self, store: Store, now: datetime | None = None):
        self._store = store
        self._read = store.read
        self._now = now

    def audience_live(self, window_minutes: int = audience.WINDOW_MINUTES) -> DataFrame:
        _require_positive(window_minutes=window_minutes)
        views = self._newest("fact_view", margin_minutes=window_minutes)
        return audience.get_live_audience(
            views, self._time(), window_minutes, viewer="user_key"
        )

    def audience_by_device(
        self, window_minutes: int = audience.WINDOW_MINUTES
    ) -> DataFrame:
        _require_positive(window_minutes=window_minutes)
        views = self._newest("fact_view", margin_minutes=window_minutes)
        return audience.audience_by_device(
            views, self._users(), window_minutes, viewer="user_key"
        )

    def live_feed(self, limit: int = audience.FEED_LENGTH) -> DataFrame:
        _require_positive(limit=limit)
        keys = ("user_key", "content_key")
        views = self._newest("fact_view", limit)
        ads = self._newest("fact_ad", limit)
        feed = audience.live_feed(views, ads, limit, keys)
        resolved = resolve_surrogate_keys(feed, [DIM_USER, DIM_CONTENT], self._read)
        columns = (
            "kind",
            "event_key",
            "event_timestamp",
            "user_id",
            "content_id",
            "detail",
        )
        return resolved.select("feed_position", *columns).orderBy("feed_position")

    def content_performance(self, content_id: str | None = None) -> DataFrame:
        return filter_by_values(
            self._read("mart_content_performance"), content_id=content_id
        )

    def content_scorecard(self, content_id: str | None = None) -> DataFrame:
        """Rank titles from the stored mart, so only the requested title's views are aggregated."""
        ranks = content.rank_titles(self._read("mart_content_performance"))
        rates = title_totals(
            filter_by_values(self._views(), content_id=content_id), "user_key"
        )
        return ranks.join(rates.select("content_id", "completion_rate"), "content_id")

    def content_daily_trend(self, content_id: str | None = None) -> DataFrame:
        return content.compute_daily_trend(
            filter_by_values(self._views(), content_id=content_id)
        )

    def top_content(
        self, genre: str | None = None, limit: int = content.TOP_TITLES
    ) -> DataFrame:
        _require_positive(limit=limit)
        titles = filter_by_values(self._read("mart_content_performance"), genre=genre)
        top_titles = filter_by_values(
            content.get_top_titles(titles, limit), list_scope="all"
        )
        return top_titles.drop("list_scope").orderBy("list_position")

    def recommendation_signals(self, content_id: str | None = None) -> DataFrame:
        return content.recommendation_signals(
            filter_by_values(self._views(), content_id=content_id),
            self._read("mart_completion_rate"),
            self._read("content_surges"),
            viewer="user_key",
        )

    def exposure_share(self) -> DataFrame:
        return content.exposure_share(self._views())

    def subscriber_profile(self, user_id: str | None = None) -> DataFrame:
        return subscribers.build_profiles(
            self._users(user_id),
            read_fact(self._store, FACT_SUBSCRIPTION, DIM_USER),
            lifetime_engagement(self._read("mart_engagement_daily")),
            read_fact(self._store, FACT_SUPPORT, DIM_USER),
        )

    def subscriber_health(self, user_id: str | None = None) -> DataFrame:
        return subscribers.compute_health_scores(
            self._users(user_id), self._read("churn_risk_scores")
        )

    def recent_activity(self, user_id: str | None = None) -> DataFrame:
        daily_engagement = filter_by_values(
            self._read("mart_engagement_daily"), user_id=user_id
        )
        return subscribers.recent_activity(daily_engagement)

    def recent_tickets(self, user_id: str | None = None) -> DataFrame:
        tickets = read_fact(self._store, FACT_SUPPORT, DIM_USER)
        return subscribers.recent_tickets(filter_by_values(tickets, user_id=user_id))

    def related_alerts(self, user_id: str | None = None) -> DataFrame:
        return subscribers.related_alerts(self._users(user_id), self._read("alerts"))

    def churn_risk(
        self,
        tier: str | None = None,
        limit: int = subscribers.PAGE_SIZE,
        offset: int = 0,
    ) -> DataFrame:
        _require_one_of("tier", tier, RISK_TIERS)
        scores = self._read("churn_risk_scores").drop("churn", "is_test", "probability")
        page = subscribers.churn_risk_list(self._users(), scores, tier, limit, offset)
        return page.orderBy("list_position")

    def engagement_segments(self) -> DataFrame:
        return subscribers.summarize_segments(
            self._users(), self._read("mart_engagement_daily")
        )

    def campaigns(self, limit: int | None = None) -> DataFrame:
        _require_positive(limit=limit)
        summary = business.campaign_summary(self._read("mart_ad_performance"))
        ordered = summary.orderBy("list_position")
        return ordered if limit is None else ordered.limit(limit)

    def dashboard_kpis(self) -> DataFrame:
        marts = {name: self._read(name) for name in catalog.MARTS}
        views, subscriptions, alerts = map(
            self._read, ("fact_view", "fact_subscription", "alerts")
        )
        views = views.selectExpr("*", "1 AS view_count")
        return business.compute_headline_metrics(
            views, marts, subscriptions, alerts, viewer="user_key"
        )

    def dashboard_series(self) -> DataFrame:
        return business.build_chart_data(
            self._read("mart_watch_time"), self._read("mart_subscriber_growth")
        )

    def anomalies(self) -> DataFrame:
        return union_anomalies(self._findings())

    def forecast(self, history_days: int = forecasting.HISTORY_DAYS) -> DataFrame:
        history = daily_watch_time(self._read("mart_watch_time"))
        series = forecasting.union_with_history(
            history, self._read("watch_time_forecast"), history_days
        )
        return series.orderBy("full_date")

    def risk_summary(self) -> DataFrame:
        scores = self._read("churn_risk_scores")
        return business.risk_summary(scores, self._read("alerts"), self._findings())

    def alerts(
        self,
        status: str | None = None,
        alert_type: str | None = None,
        severity: str | None = None,
        limit: int = operations.PAGE_SIZE,
        offset: int = 0,
    ) -> DataFrame:
        _require_one_of("status", status, STATUSES)
        _require_one_of(
            "alert_type", alert_type, tuple(rule.alert_type for rule in RULES)
        )
        _require_one_of("severity", severity, SEVERITIES)
        stored_alerts = self._read("alerts")
        page = operations.list_alerts(
            stored_alerts, status, alert_type, severity, limit, offset
        )
        return page.orderBy("list_position")

    def pending_notifications(self) -> DataFrame:
        return pending_notifications(self._read("alerts"))

    def alert_volume(self) -> DataFrame:
        return operations.compute_alert_volume(self._read("alerts"))

    def data_quality(self, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
        return health_checks.build_report(
            self._read, read_run_log(self._store), self._time(), limits
        )

    def row_counts(self) -> DataFrame:
        return self._store.row_counts(catalog.COUNTED_TABLES)

    def recent_runs(self) -> DataFrame:
        return operations.recent_runs(self._read("run_log"), self._time())

    def _time(self) -> datetime:
        return self._now or utc_now()

    def _newest(
        self, fact_name: str, min_events: int = 1, margin_minutes: int = 0
    ) -> DataFrame:
        """Read at least a fact's latest ``min_events`` rows and ``margin_minutes`` before them."""
        table = self._store.table(fact_name)
        for lookback in LOOKBACK_WINDOWS:
            since = self._time() - lookback
            if table.read(since).count() >= min_events:
                return table.read(since - timedelta(minutes=margin_minutes))
        return table.read()

    def _users(self, user_id: str | None = None) -> DataFrame:
        return filter_by_values(self._read("dim_user"), user_id=user_id)

    def _views(self) -> DataFrame:
        return read_fact(self._store, FACT_VIEW, DIM_CONTENT)

    def _findings(self) -> dict[str, DataFrame]:
        return {name: self._read(name) for name in DETECTORS}


def _require_one_of(name: str, value: str | None, allowed: tuple[str, ...]) -> None:
    if value is not None and value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")


def _require_positive(**values: int | None) -> None:
    for name, value in values.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
