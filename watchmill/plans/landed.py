"""Lazy query plans for cleaned tables, marts and anomalies, built directly on the landing zone.

No prior load is required, and Spark reads only the sources and columns that a result needs.
"""

from collections.abc import Callable, Iterable
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from watchmill.models import anomalies, churn
from watchmill.models.churn_features import churn_features, stratified_split
from watchmill.operators import marts, messages
from watchmill.operators.cleaning import ParentTables, clean, select_distinct_ids
from watchmill.operators.star import FACT_AD, Fact
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import (
    ADS,
    CONTENT,
    PARENT_SOURCES,
    SUBSCRIPTIONS,
    USERS,
    VIEWS,
    Source,
)
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.ranking import first_per_key
from watchmill.toolkit.scratch import materialize

Audit = Callable[[Source, DataFrame, ParentTables], DataFrame]


class Landed:
    """Tables derived from the raw sources of one ``Landing``.

    With ``share_views``, the cleaned views are materialized once to a scratch table, which speeds
    up queries that aggregate them in several ways.
    """

    def __init__(self, landing: Landing, share_views: bool = False):
        self.landing = landing
        self._share_views = share_views
        self._cleaned: dict[Source, DataFrame] = {}
        self._ids: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str, share_views: bool = False) -> Self:
        return cls(Landing(spark, folder), share_views)

    def cleaned(self, source: Source) -> DataFrame:
        if source not in self._cleaned:
            self._cleaned[source] = clean(
                source, self.landing.lines(source), self.parents(source)
            )
        return self._cleaned[source]

    def parents(self, source: Source) -> dict[str, DataFrame]:
        """Return the valid parent IDs for each foreign key of ``source``."""
        for key in set(source.foreign_keys) - self._ids.keys():
            self._ids[key] = select_distinct_ids(
                key, self.landing.lines(PARENT_SOURCES[key])
            )
        return {key: self._ids[key] for key in source.foreign_keys}

    def audit(self, check: Audit, sources: Iterable[Source]) -> DataFrame:
        """Run a ``cleaning_audit`` check on each source and union the results."""
        return union_all(
            check(source, self.landing.lines(source), self.parents(source))
            for source in sources
        )

    def events_so_far(self, fact: Fact) -> DataFrame:
        """Union and deduplicate batch and streamed view or ad events, preferring batch rows."""
        batch = self.cleaned(fact.source)
        parent_ids = self.parents(fact.source)
        if fact == FACT_AD:
            parent_ids["campaign_id"] = select_distinct_ids("campaign_id", batch)
        validated = messages.validate_messages(
            messages.filter_for_fact(fact, self.landing.messages()), parent_ids
        )
        streamed = messages.filter_accepted(fact, validated).selectExpr(
            "msg_no", *batch.columns
        )
        combined = union_all([batch, streamed])
        return first_per_key(combined, [fact.business_key], "msg_no NULLS FIRST").drop(
            "msg_no"
        )

    @property
    def users(self) -> DataFrame:
        return self.cleaned(USERS)

    @property
    def subscriptions(self) -> DataFrame:
        return self.cleaned(SUBSCRIPTIONS)

    @cached_property
    def views(self) -> DataFrame:
        """Cleaned views enriched with the event date, user device and content attributes."""
        views = self._views_joined_in_order(USERS, CONTENT)
        if self._share_views:
            return materialize(
                views.drop("event_id", "event_timestamp", "duration_imputed")
            )
        return views

    @cached_property
    def views_by_user(self) -> DataFrame:
        """``views`` with users joined last, so per-user aggregations reuse that join's shuffle."""
        return (
            self.views
            if self._share_views
            else self._views_joined_in_order(CONTENT, USERS)
        )

    @cached_property
    def watch_time(self) -> DataFrame:
        return marts.watch_time(self.views)

    @cached_property
    def daily_watch_time(self) -> DataFrame:
        return marts.daily_watch_time(self.watch_time)

    @cached_property
    def engagement_daily(self) -> DataFrame:
        return marts.engagement_daily(self.views_by_user)

    @cached_property
    def ad_performance(self) -> DataFrame:
        return marts.ad_performance(marts.with_day(self.cleaned(ADS)))

    @cached_property
    def findings(self) -> dict[str, DataFrame]:
        return anomalies.findings(self.watch_time, self.ad_performance, self.views)

    @cached_property
    def churn_features(self) -> DataFrame:
        return churn_features(self.users, self.subscriptions, self.engagement_daily)

    @cached_property
    def churn_scores(self) -> DataFrame:
        """Churn scores for all subscribers. The model is fitted on first access."""
        subscribers = materialize(stratified_split(self.churn_features))
        return churn.score(subscribers, churn.fit(subscribers.filter("NOT is_test")))

    def _views_joined_in_order(self, *parents: Source) -> DataFrame:
        lookups = {
            USERS: self.users.selectExpr("user_id", "device AS device_name"),
            CONTENT: self.cleaned(CONTENT),
        }
        parent_tables = {parent.key: lookups[parent] for parent in parents}
        return marts.with_day(clean(VIEWS, self.landing.lines(VIEWS), parent_tables))
