"""Warehouse health checks: volume, nulls, keys, ranges, freshness, runs and dead letters."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from watchmill.functions.sql import literal
from watchmill.functions.times import seconds_between
from watchmill.operators.cleaning import MAX_WATCH_SECONDS
from watchmill.operators.star import TableReader
from watchmill.toolkit.frames import union_all


@dataclass(frozen=True)
class Limits:
    min_views: int = 1000
    max_null_percent: float = 10
    max_age_hours: float = 24


DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class Check:
    """A threshold check on an aggregate expression. ``otherwise`` is the status if it is not met."""

    name: str
    category: str
    measure: str
    threshold: str = "= 0"
    otherwise: str = "fail"
    decimals: int = 0

    @property
    def as_struct(self) -> str:
        return f"""struct(
            {literal(self.name)} AS check_name,
            {literal(self.category)} AS category,
            round(double({self.measure}), {self.decimals}) AS measured,
            {literal(self.threshold)} AS threshold,
            IF({self.measure} {self.threshold}, 'pass', {literal(self.otherwise)}) AS status)"""


def recent_failures_expr(now: datetime) -> str:
    """Build a run log aggregate that counts permanent task failures in the 24 hours before ``now``."""
    return f"count_if(status = 'failed' AND logged_at > {literal(now)} - INTERVAL 24 HOURS)"


def build_report(
    read_table: TableReader,
    run_log: DataFrame | None,
    now: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per check, with the worst overall status. A missing ``run_log`` is a warning."""
    views = read_table("fact_view")
    ads = read_table("fact_ad")
    users = read_table("dim_user")
    dead_letters = read_table("dead_letters")
    orphan_views = views.join(users, "user_key", "left_anti")
    orphan_ads = ads.join(read_table("dim_campaign"), "campaign_key", "left_anti")
    clicks_without_impression = "count_if(click = 1 AND NOT impression <=> 1)"
    results = [
        _run_checks(views, *_view_checks(now, limits)),
        _run_checks(
            views,
            Check(
                "duplicate_events", "duplicate", "count(*) - count(DISTINCT event_id)"
            ),
        ),
        _run_checks(
            users,
            Check(
                "duplicate_users", "uniqueness", "count(*) - count(DISTINCT user_id)"
            ),
        ),
        _run_checks(orphan_views, Check("orphan_views", "referential", "count(*)")),
        _run_checks(orphan_ads, Check("orphan_ads", "referential", "count(*)")),
        _run_checks(
            ads, Check("click_rule", "business_rule", clicks_without_impression)
        ),
        _run_checks(
            dead_letters,
            Check("dead_letters", "streaming", "count(*)", otherwise="warn"),
        ),
    ]
    if run_log is None:
        placeholder_df = views.sparkSession.range(1)
        results.append(
            _run_checks(
                placeholder_df, Check("run_failures", "runs", "NULL", otherwise="warn")
            )
        )
    else:
        results.append(
            _run_checks(
                run_log, Check("run_failures", "runs", recent_failures_expr(now))
            )
        )
    worst_status_expr = (
        "max_by(status, array_position(array('pass', 'warn', 'fail'), status)) OVER ()"
    )
    return union_all(results).selectExpr("*", f"{worst_status_expr} AS overall_status")


def summarize_report(report: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_report`` into one row of pass, warn and fail counts."""
    return report.selectExpr(
        "max(overall_status) AS overall_status",
        "count_if(status = 'pass') AS passing",
        "count_if(status = 'warn') AS warning",
        "count_if(status = 'fail') AS failing",
    )


def _view_checks(now: datetime, limits: Limits) -> list[Check]:
    null_percent = (
        "coalesce(try_divide(100D * count_if(watch_seconds IS NULL), count(*)), 0)"
    )
    age_hours = (
        f"double({seconds_between('max(event_timestamp)', literal(now))}) / 3600"
    )
    out_of_range = f"count_if(watch_seconds NOT BETWEEN 0 AND {MAX_WATCH_SECONDS})"
    return [
        Check("view_volume", "volume", "count(*)", f">= {limits.min_views}"),
        Check(
            "watch_null_pct",
            "null",
            null_percent,
            f"< {limits.max_null_percent}",
            "warn",
            2,
        ),
        Check(
            "freshness_hours",
            "freshness",
            age_hours,
            f"<= {limits.max_age_hours}",
            "warn",
            1,
        ),
        Check("watch_range", "range", out_of_range),
    ]


def _run_checks(df: DataFrame, *checks: Check) -> DataFrame:
    """Evaluate the checks in a single pass over ``df`` and return one row per check."""
    result_structs = ", ".join(check.as_struct for check in checks)
    return df.selectExpr(f"array({result_structs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
