"""Clean raw lines: parse types, standardise values, deduplicate by business key and drop orphans."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from watchmill.functions.parsing import (
    to_date,
    to_flag,
    to_decimal,
    to_number,
    to_timestamp,
)
from watchmill.functions.sql import exprs, literal, alias_exprs
from watchmill.functions.text import standardise_spelling, trim_whitespace
from watchmill.sources.schemas import (
    ADS,
    CONTENT,
    SUBSCRIPTIONS,
    SUPPORT,
    USERS,
    VIEWS,
    Source,
)
from watchmill.toolkit.frames import with_global_aggregates
from watchmill.toolkit.ranking import first_per_key, skew_join_grouping_key

ParentTables = Mapping[str, DataFrame]
"""Cleaned user and title tables, keyed by foreign key column: ``user_id`` and ``content_id``."""

# Canonical values for each categorical column.
SUBSCRIPTION_TYPES = ("Free", "Basic", "Premium", "Family")
REGIONS = ("North", "South", "East", "West", "Central")
DEVICES = ("Mobile", "TV", "Smart TV", "Tablet", "Web")
PLANS = ("Basic", "Standard", "Premium", "Family")
PLAN_ALIASES = {"Prem": "Premium", "Gold": "Premium"}
STATUSES = ("active", "cancelled", "expired", "paused")

# Boolean flag values sent by ad servers.
IMPRESSION_TRUE_VALUES = ("1", "yes")
CLICK_TRUE_VALUES = ("1", "yes", "clicked")
FALSE_VALUES = ("0", "no")

MAX_WATCH_SECONDS = 21600

DURATION = to_number("duration")
IMPRESSION = to_flag("impression", IMPRESSION_TRUE_VALUES, FALSE_VALUES)
CLICK = to_flag("click", CLICK_TRUE_VALUES, FALSE_VALUES)

# SQL expressions that derive each cleaned column from the trimmed raw values.
VALUE_RULES: dict[Source, dict[str, str]] = {
    USERS: {
        "subscription_type": (
            f"coalesce({standardise_spelling('subscription_type', SUBSCRIPTION_TYPES)}, 'Unknown')"
        ),
        "region": f"coalesce({standardise_spelling('region', REGIONS)}, 'Unknown')",
        "device": f"coalesce({standardise_spelling('device', DEVICES)}, 'Unknown')",
    },
    CONTENT: {
        "genre": "coalesce(genre, 'Unknown')",
        "language": "coalesce(language, 'Unknown')",
        "release_date": to_date("release_date"),
        "duration": f"IF({DURATION} >= 0, abs({DURATION}), NULL)",
    },
    VIEWS: {
        "event_type": "coalesce(lower(event_type), 'unknown')",
        "watch_seconds": to_decimal("watch_seconds", within=(0, MAX_WATCH_SECONDS)),
        "event_timestamp": to_timestamp("event_timestamp"),
    },
    ADS: {
        "campaign_id": "coalesce(campaign_id, 'UNKNOWN')",
        "impression": f"IF({CLICK} = 1, 1, {IMPRESSION})",
        "click": CLICK,
        "event_timestamp": to_timestamp("event_timestamp"),
    },
    SUBSCRIPTIONS: {
        "plan": f"coalesce({standardise_spelling('plan', PLANS, PLAN_ALIASES)}, 'Unknown')",
        "status": standardise_spelling("status", STATUSES, otherwise="unknown"),
        "start_date": to_date("start_date"),
    },
    SUPPORT: {
        "issue_type": "coalesce(issue_type, 'Unknown')",
        "created_at": to_timestamp("created_at"),
    },
}


def clean(source: Source, lines: DataFrame, parents: ParentTables) -> DataFrame:
    """Clean and deduplicate a source, then drop orphan rows.

    Only the first line per key is considered: if it has an invalid timestamp or an unknown user or
    title, the key is dropped even if later lines are valid. ``parents`` are joined in order and
    their other columns are kept, so each join both validates and enriches the rows.
    """
    df = clean_without_orphan_check(source, lines)
    for foreign_key, parent_df in parents.items():
        df = df.join(parent_df, foreign_key)
    id_columns = ", ".join((source.key, *source.foreign_keys))
    return df.selectExpr(source.key, *source.foreign_keys, f"* EXCEPT ({id_columns})")


def clean_without_orphan_check(source: Source, lines: DataFrame) -> DataFrame:
    """Clean and deduplicate a source without validating its foreign keys."""
    df = parse_and_deduplicate(source, lines.filter(f"{source.key} IS NOT NULL"))
    return df.filter(f"{source.time_column} IS NOT NULL") if source.time_column else df


def select_distinct_ids(key: str, df: DataFrame) -> DataFrame:
    """Select the distinct ids in column ``key``, which is all an orphan check needs."""
    return df.selectExpr(*skew_join_grouping_key(key)).distinct().selectExpr(key)


def with_source_file(source: Source, df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{literal(source.file_name)} AS source_file")


def parse_and_deduplicate(
    source: Source, lines: DataFrame, approximate_median: bool = False
) -> DataFrame:
    """Clean values and keep the first line per key, without filtering out invalid rows.

    Values are parsed before the shuffle because numbers and timestamps are smaller than strings.
    """
    df = deduplicate_lines(
        source, apply_value_rules(source, trim_values(source, lines), "line_no")
    )
    return impute_durations(df, approximate_median) if source == CONTENT else df


def deduplicate_lines(source: Source, lines: DataFrame) -> DataFrame:
    """Keep the line with the lowest ``line_no`` for each key."""
    grouping_key = (
        [source.key] if source.foreign_keys else skew_join_grouping_key(source.key)
    )
    return first_per_key(lines, grouping_key, "line_no").drop("line_no")


def trim_values(source: Source, lines: DataFrame) -> DataFrame:
    """Trim all source columns except ids, where whitespace is significant."""
    value_columns = [column for column in source.columns if not column.endswith("_id")]
    return lines.selectExpr(
        f"* EXCEPT ({', '.join(value_columns)})",
        *(f"{trim_whitespace(column)} AS {column}" for column in value_columns),
    )


def apply_value_rules(
    source: Source, trimmed_lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the ids, the values cleaned by ``VALUE_RULES`` and any ``extra_columns``."""
    value_exprs = alias_exprs(VALUE_RULES[source])
    return trimmed_lines.selectExpr(
        source.key, *source.foreign_keys, *value_exprs, *extra_columns
    )


def flag_orphans(source: Source, df: DataFrame, parents: ParentTables) -> DataFrame:
    """Add ``unknown_user`` and ``unknown_content``; each is false if the source lacks that foreign key."""
    for foreign_key, flag in (
        ("user_id", "unknown_user"),
        ("content_id", "unknown_content"),
    ):
        if foreign_key in source.foreign_keys:
            parent_keys = parents[foreign_key].selectExpr(
                foreign_key, "true AS is_known"
            )
            df = df.join(parent_keys, foreign_key, "left").selectExpr(
                "* EXCEPT (is_known)", f"is_known IS NULL AS {flag}"
            )
        else:
            df = df.selectExpr("*", f"false AS {flag}")
    return df


def impute_durations(titles: DataFrame, approximate: bool = False) -> DataFrame:
    """Replace ``duration`` with ``duration_min``, rounded to 2 decimals, imputing nulls with the median."""
    durations = titles.filter("content_id IS NOT NULL AND duration IS NOT NULL")
    if approximate:
        median_input = durations
        median_expr = "approx_percentile(round(duration, 2), 0.5, 10000)"
    else:
        # Use decimals: as doubles, the mean of 47.00 and 47.01 is just below 47.005 and rounds down.
        low, high = (
            f"try_cast({agg_func}(middle) AS DECIMAL(32,16))"
            for agg_func in ("min", "max")
        )
        median_input = _middle_durations(durations)
        median_expr = f"coalesce(double(round(({low} + {high}) * 0.5, 2)), avg(middle))"
    return with_global_aggregates(
        titles, median_input, median_duration=median_expr
    ).selectExpr(
        "* EXCEPT (duration, median_duration)",
        "coalesce(round(duration, 2), median_duration) AS duration_min",
        "duration IS NULL AS duration_imputed",
    )


def _middle_durations(durations: DataFrame) -> DataFrame:
    """Return one or two values whose mean equals the exact median to 2 decimals.

    Only a histogram of 0.01-minute bins is sorted. If the median falls inside a bin, any value in
    that bin works. If it falls between two, the lower bin's max and the upper bin's min are used.
    """
    bins = durations.groupBy(*exprs("round(duration, 2) AS bin")).agg(
        *exprs("count(*) AS titles", "min(duration) AS bottom", "max(duration) AS top")
    )
    cumulative_bins = bins.selectExpr(
        "*",
        "sum(titles) OVER (ORDER BY bin) AS through",
        "sum(titles) OVER () AS total",
    )
    return cumulative_bins.filter(
        "total BETWEEN 2 * (through - titles) AND 2 * through"
    ).selectExpr("IF(2 * through = total, top, bottom) AS middle")
