"""Data quality tests that the marts must pass before models and alerts can use them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchmill.functions.sql import exprs, literal
from watchmill.toolkit.frames import union_all


@dataclass(frozen=True)
class Assertion:
    """A constraint on one mart column. All ``in_range`` assertions are reported as a single test."""

    test_type: str
    mart: str
    column: str

    @property
    def target(self) -> str:
        return "rates" if self.test_type == "in_range" else f"{self.mart}.{self.column}"


ASSERTIONS = (
    Assertion("not_null", "mart_watch_time", "full_date"),
    Assertion("not_null", "mart_watch_time", "total_watch_seconds"),
    Assertion("not_null", "mart_completion_rate", "avg_completion_rate"),
    Assertion("not_null", "mart_retention", "full_date"),
    Assertion("not_null", "mart_retention", "active_users"),
    Assertion("not_null", "mart_subscriber_growth", "full_date"),
    Assertion("not_null", "mart_content_performance", "content_id"),
    Assertion("not_null", "mart_engagement_daily", "user_id"),
    Assertion("not_null", "mart_engagement_daily", "date_key"),
    Assertion("unique", "mart_retention", "full_date"),
    Assertion("unique", "mart_subscriber_growth", "full_date"),
    Assertion("unique", "mart_content_performance", "content_id"),
    Assertion("in_range", "mart_completion_rate", "avg_completion_rate"),
    Assertion("in_range", "mart_ad_performance", "ad_fill_rate"),
    Assertion("in_range", "mart_ad_performance", "ctr"),
)


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(f"{column} IS NULL")


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(f"{column} IS NOT NULL").groupBy(column).count().filter("count > 1")
    )


def impossible_rates(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(f"{column} < 0 OR {column} > 1")


VIOLATION_FINDERS = {
    "not_null": null_rows,
    "unique": repeated_values,
    "in_range": impossible_rates,
}


def violations(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return all test violations, each encoded as JSON in ``violating_row``."""
    return union_all(
        VIOLATION_FINDERS[assertion.test_type](
            marts[assertion.mart], assertion.column
        ).selectExpr(
            f"{literal(assertion.test_type)} AS test_type",
            f"{literal(assertion.target)} AS target",
            f"{literal(assertion.mart)} AS mart_name",
            "to_json(struct(*)) AS violating_row",
        )
        for assertion in ASSERTIONS
    )


def summarize_violations(violations_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``violations`` into one row per test, including passing tests."""
    test_keys = dict.fromkeys(
        f"({literal(a.test_type)}, {literal(a.target)})" for a in ASSERTIONS
    )
    tests_df = violations_df.sparkSession.sql(
        f"VALUES {', '.join(test_keys)} AS tests(test_type, target)"
    )
    return (
        union_all([tests_df, violations_df])
        .groupBy("test_type", "target")
        .agg(*exprs("count(mart_name) AS violations"))
        .selectExpr(
            "*", "violations = 0 AS passed", "max(violations) OVER () = 0 AS gate_open"
        )
    )
