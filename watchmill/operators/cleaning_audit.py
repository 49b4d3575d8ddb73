"""Data quality audits: source profiles, repair counts and dropped lines."""

from pyspark.sql import DataFrame

from watchmill.functions.parsing import to_date, to_number, to_timestamp
from watchmill.functions.sql import exprs, literal, alias_exprs
from watchmill.functions.text import trim_whitespace
from watchmill.operators.cleaning import (
    CLICK,
    DURATION,
    IMPRESSION,
    MAX_WATCH_SECONDS,
    VALUE_RULES,
    ParentTables,
    deduplicate_lines,
    flag_orphans,
    trim_values,
)
from watchmill.sources.schemas import ADS, CONTENT, SUBSCRIPTIONS, USERS, VIEWS, Source
from watchmill.toolkit.ranking import skew_join_grouping_key

PARSED_WATCH_SECONDS = to_number("watch_seconds")
STATUS = VALUE_RULES[SUBSCRIPTIONS]["status"]
CLICK_WITHOUT_IMPRESSION = f"{CLICK} = 1 AND NOT {IMPRESSION} <=> 1"

# Predicates matching the trimmed lines that need each type of repair.
REPAIRS: dict[Source, dict[str, str]] = {
    USERS: {
        "region_missing": "region IS NULL OR region = 'Unknown'",
        "device_missing": "device IS NULL",
        "subscription_type_missing": "subscription_type IS NULL",
    },
    CONTENT: {
        "duration_negative": f"{DURATION} < 0",
        "duration_imputed": f"{VALUE_RULES[CONTENT]['duration']} IS NULL",
        "release_date_null": f"{VALUE_RULES[CONTENT]['release_date']} IS NULL",
    },
    VIEWS: {
        "event_type_missing": "event_type IS NULL",
        "watch_negative": f"{PARSED_WATCH_SECONDS} < 0",
        "watch_too_large": f"{PARSED_WATCH_SECONDS} > {MAX_WATCH_SECONDS}",
        "watch_null": f"{VALUE_RULES[VIEWS]['watch_seconds']} IS NULL",
    },
    ADS: {
        "impression_invalid": f"impression IS NOT NULL AND {IMPRESSION} IS NULL",
        "click_invalid": f"click IS NOT NULL AND {CLICK} IS NULL",
        "click_without_impression": CLICK_WITHOUT_IMPRESSION,
        "campaign_id_missing": f"campaign_id IS NULL AND {to_timestamp('event_timestamp')} IS NOT NULL",
    },
    SUBSCRIPTIONS: {
        "plan_missing": "plan IS NULL",
        "status_unmapped": f"{STATUS} = 'unknown' AND NOT lower(status) <=> 'unknown'",
        "start_date_null": f"{VALUE_RULES[SUBSCRIPTIONS]['start_date']} IS NULL",
    },
}

# Predicates for event measures that cannot be parsed or that violate a business rule.
MEASURE_CHECKS: dict[Source, dict[str, str]] = {
    VIEWS: {
        "is_unreadable": f"{PARSED_WATCH_SECONDS} IS NULL",
        "is_impossible": f"{PARSED_WATCH_SECONDS} NOT BETWEEN 0 AND {MAX_WATCH_SECONDS}",
    },
    ADS: {
        "is_unreadable": f"{IMPRESSION} IS NULL OR {CLICK} IS NULL",
        "is_impossible": CLICK_WITHOUT_IMPRESSION,
    },
}


def profile_columns(source: Source, lines: DataFrame) -> DataFrame:
    """Count values per column that are missing, padded, or parseable as numbers, dates or timestamps."""
    trimmed_df = lines.selectExpr(
        "*", *(f"{trim_whitespace(name)} AS {name}_core" for name in source.columns)
    )
    profile_exprs = ", ".join(
        _profile_expr(name, f"{name}_core") for name in source.columns
    )
    return trimmed_df.selectExpr(f"array({profile_exprs}) AS profiles").selectExpr(
        f"{literal(source.raw_name)} AS table_name", "inline(profiles)"
    )


def count_repairs(source: Source, lines: DataFrame, parents: ParentTables) -> DataFrame:
    """Count the lines needing each type of repair, excluding null keys, duplicates and orphans."""
    trimmed_df = trim_values(source, lines.filter(f"{source.key} IS NOT NULL"))
    flagged_df = trimmed_df.selectExpr(
        "line_no", source.key, *source.foreign_keys, *alias_exprs(REPAIRS[source])
    )
    deduplicated_df = deduplicate_lines(source, flagged_df)
    for foreign_key in source.foreign_keys:
        deduplicated_df = deduplicated_df.join(
            parents[foreign_key], foreign_key, "left_semi"
        )
    count_entries = ", ".join(
        f"{literal(repair)}, count_if({repair})" for repair in REPAIRS[source]
    )
    return deduplicated_df.selectExpr(f"map({count_entries}) AS counts").selectExpr(
        f"{literal(source.name)} AS table_name",
        "explode(counts) AS (repair, row_count)",
    )


def dropped_lines(source: Source, lines: DataFrame, parents: ParentTables) -> DataFrame:
    """Return the lines dropped by cleaning, each with the first matching reason."""
    reason_expr = """
        CASE WHEN missing_key THEN 'missing_key'
             WHEN duplicate THEN 'duplicate'
             WHEN unknown_user THEN 'unknown_user'
             WHEN unknown_content THEN 'unknown_content'
             WHEN bad_time THEN 'bad_time' END
    """
    validated_df = _flag_invalid_lines(source, lines, parents).selectExpr(
        f"{literal(source.name)} AS table_name",
        "line_no",
        f"{source.key} AS business_key",
        f"{reason_expr} AS reason",
        "IF(duplicate, first_line_no, NULL) AS first_line_no",
    )
    return validated_df.filter("reason IS NOT NULL")


def delivery_quality(
    source: Source, lines: DataFrame, parents: ParentTables
) -> DataFrame:
    """Count the view or ad lines failing each check per delivery date, including duplicates."""
    flag_by_metric = {
        "missing_keys": "missing_key",
        "repeated_keys": "duplicate",
        "unknown_users": "unknown_user",
        "unknown_titles": "unknown_content",
        "bad_times": "bad_time",
        "null_values": "is_unreadable",
        "rule_violations": "is_impossible",
    }
    count_exprs = [
        f"count_if({flag}) AS {metric}" for metric, flag in flag_by_metric.items()
    ]
    return (
        _flag_invalid_lines(
            source, lines, parents, *alias_exprs(MEASURE_CHECKS[source])
        )
        .groupBy(*exprs(f"{literal(source.name)} AS table_name", "landed_on"))
        .agg(*exprs("count(*) AS line_count", *count_exprs))
    )


def _profile_expr(column: str, trimmed_column: str) -> str:
    """Build an aggregate expression that profiles a column from its raw and trimmed values."""
    return f"""struct(
        {literal(column)} AS column_name,
        count(*) AS row_count,
        count(*) - count({column}) AS missing_count,
        count({to_number(trimmed_column)}) AS number_count,
        count({to_date(trimmed_column)}) AS date_count,
        count({to_timestamp(trimmed_column)}) AS time_count,
        count_if({trimmed_column} != {column}) AS padded_count,
        coalesce(sum(length({column})), 0) AS char_count)"""


def _flag_invalid_lines(
    source: Source, lines: DataFrame, parents: ParentTables, *extra_flags: str
) -> DataFrame:
    """Return all lines with a flag for each drop reason, plus any ``extra_flags``."""
    bad_time_expr = (
        f"{to_timestamp(source.time_column)} IS NULL" if source.time_column else "false"
    )
    flagged_df = trim_values(source, lines).selectExpr(
        "line_no",
        "landed_on",
        source.key,
        *source.foreign_keys,
        f"{bad_time_expr} AS bad_time",
        *extra_flags,
    )
    duplicate_keys = (
        lines.groupBy(*exprs(*skew_join_grouping_key(source.key)))
        .agg(*exprs("min(line_no) AS first_line_no", "count(*) AS copies"))
        .filter("copies > 1")
        .selectExpr(source.key, "first_line_no")
    )
    joined_df = flagged_df.join(duplicate_keys, source.key, "left")
    return flag_orphans(source, joined_df, parents).selectExpr(
        "*",
        f"{source.key} IS NULL AS missing_key",
        "coalesce(line_no > first_line_no, false) AS duplicate",
    )
